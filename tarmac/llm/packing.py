"""Packing of tokenized documents into training sequences.

Documents are dealt into random groups, and each group is packed by itself with
first-fit decreasing: the longest piece first, into the first sequence that has
room. A tournament tree over the sequences' free space finds that sequence in
logarithmic time. Sequences that stay short of full, because nothing small
enough was left, are emptied again; their pieces are laid end to end and cut
where a sequence ends, so that a group pads at most one sequence by much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tokens import word_ids

#: UTF-8 bytes of text packed together; a byte gives at most one token.
GROUP_BYTES = 8 << 20

#: UTF-8 bytes of text tokenized together.
TEXT_BYTES = 8 << 20

#: Bytes of token ids that a task hands on at once.
BATCH_BYTES = 2 << 20

#: Sequences at least this full keep their pieces.
FULL = 0.995

#: Bytes per token id.
WIDTH = 4

PIECE = "id long, start long, length long, doc_tokens long, ids binary"


class FreeSpace:
    """Sequences in order, each with its free space; a tournament tree of the largest free space."""

    def __init__(self, sequences: int, size: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [size] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Puts ``length`` into the first sequence with room for it; returns its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        most[node] -= length
        place = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return place


def first_fit_decreasing(lengths: Iterable[int], size: int) -> list[int]:
    """The sequence of each piece; no length exceeds ``size``."""
    lengths = list(lengths)
    free, places = FreeSpace(len(lengths), size), [0] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        places[piece] = free.take(lengths[piece])
    return places


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``TEXT_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def _cut(path: str, size: int, end_id: int):
    """Tokenizes documents and cuts them into pieces of at most ``size``."""
    end = int(end_id).to_bytes(WIDTH, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(path).encode
        for run in (run for batch in batches for run in _runs(batch)):
            rows, held = [], 0
            for doc, text_ids in zip(run["id"], encode(run["text"])):
                ids = text_ids.as_py() + end
                for at in range(0, len(ids), size * WIDTH):
                    part = ids[at : at + size * WIDTH]
                    rows.append((doc.as_py(), at // WIDTH, len(part) // WIDTH, len(ids) // WIDTH, part))
                    held += len(part)
                    if held >= BATCH_BYTES:
                        yield _as_batch(rows)
                        rows, held = [], 0
            if rows:
                yield _as_batch(rows)

    return pieces


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows)
    types = [pa.int64()] * 4 + [pa.binary()]
    names = ["id", "start", "length", "doc_tokens", "ids"]
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, types)], names=names)


def _pack(size: int):
    """Packs one group of pieces into numbered sequences."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "start", "length"], ignore_index=True)
        group["sequence"] = first_fit_decreasing(group["length"], size)
        used = group.groupby("sequence")["length"].transform("sum")
        full, loose = group[used >= FULL * size], group[used < FULL * size]
        full = full.assign(offset=full.groupby("sequence")["length"].cumsum() - full["length"])
        rows, at, first = [], 0, int(group["sequence"].max()) + 1
        for piece in loose.itertuples(index=False):
            done = 0
            while done < piece.length:
                part = min(size - at % size, piece.length - done)
                ids = piece.ids[done * WIDTH : (done + part) * WIDTH]
                rows.append((piece.id, piece.start + done, part, piece.doc_tokens, ids, first + at // size, at % size))
                done, at = done + part, at + part
        columns = ["id", "start", "length", "doc_tokens", "ids", "sequence", "offset"]
        packed = pd.concat([full[columns], pd.DataFrame(rows, columns=columns)]) if rows else full[columns]
        numbers = np.unique(packed["sequence"], return_inverse=True)[1]
        packed["sequence"] = numbers + (int(group["group"].iloc[0]) << 32)
        return packed.astype({"id": "Int64"})

    return pack


def pack(
    docs: DataFrame, id_col: str, text_col: str, tokenizer: str, size: int = 2048, end_id: int = 1, seed: int = 0
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` tokens.

    Returns (id, start, length, doc_tokens, ids, sequence, offset): ``ids`` are
    the piece's token ids as little-endian 32-bit numbers, ``start`` its place in
    the document, ``doc_tokens`` the document's length with its end token, and
    ``offset`` the piece's place in ``sequence``. Every document ends in
    ``end_id``; a null or empty text is that token alone. Rows that repeat are
    packed as often as they occur, null ids stay null, and an empty table gives
    no rows. ``tokenizer`` is a file that the executors can read.

    Pieces go to groups by a hash, so one long document or a common text never
    fills a group; groups grow in number, not in size.
    """
    size_of_text = docs.agg(F.sum(F.octet_length(text_col) + 1)).first()[0] or 0
    groups = max(1, -(-size_of_text // GROUP_BYTES))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    pieces = texts.mapInArrow(_cut(tokenizer, size, end_id), PIECE)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "id", "start", "ids"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(_pack(size), PIECE + ", sequence long, offset long")
