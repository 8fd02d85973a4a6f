"""Token ids of whole texts, with each different word looked up once.

The tokenizer never joins characters across white space, so a text's ids are the
ids of its words put together. Arrow finds the different words of many texts and
puts their ids together again; only the different words go through Python, and
the tokenizer sees only letter runs that were not met lately.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of letter runs and their ids that a Python worker remembers.
REMEMBERED = 96 << 20

#: What a letter run takes in memory beside its letters and ids.
ENTRY = 180

_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


#: How byte-level vocabularies write bytes: visible Latin-1 characters stand for
#: themselves, all others for the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_SHOWN = "".join(chr(_BYTES.get(byte, byte)) for byte in range(256))


class _PieceIds(dict):
    """Letter run, digit or other run -> its ids.

    When half of the memory is full, its pieces become the older half and the
    previous older half is forgotten. Pieces found there move back, so those in
    steady use are never tokenized again.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize, self.older, self.held = tokenizer.model.tokenize, {}, 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            shown = piece if piece.isascii() else codecs.charmap_decode(piece.encode(), "strict", _SHOWN)[0]
            ids = array("I", [token.id for token in self.tokenize(shown)]).tobytes()
        if self.held > REMEMBERED // 2:
            self.older, self.held = self.copy(), 0
            self.clear()
        self[piece] = ids
        self.held += len(piece) + len(ids) + ENTRY
        return ids


class WordIds:
    """Ids of UTF-8 texts as little-endian 32-bit numbers.

    For a tokenizer that lowers its input, cuts it at white space, and encodes
    letter runs, single digits and other runs separately. Plain words go
    straight to its BPE model, which is much faster; all others take its whole
    path.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = _PieceIds(self.tokenizer)

    def word(self, word: bytes) -> bytes:
        """The ids of a text without ASCII white space."""
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.isalpha():
            return self.pieces[text.lower()]
        body, tail = (text[:-1], text[-1]) if text.endswith((",", ".")) else (text, "")
        if body.isalpha() and is_normalized("NFC", body) and "Σ" not in body:
            body = body.lower()
            if body.isalpha() and body.islower():
                return self.pieces[body] + self.pieces[tail] if tail else self.pieces[body]
        if text.isascii() and text.isprintable() and "<|" not in text:
            return b"".join([self.pieces[piece] for piece in _PIECES.findall(text.lower())])
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each whole text of a binary array; a null has none."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_binary()).view(pa.large_string()))
        seen = words.values.dictionary_encode()
        different = seen.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids = pa.array([self.word(word) for word in different], pa.large_binary()).take(seen.indices)
        _, ends, data = ids.buffers()
        starts = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()] if len(ids) else np.zeros(len(texts) + 1, int)
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(starts), data])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table a Python worker, kept between its tasks."""
    return WordIds(path)
