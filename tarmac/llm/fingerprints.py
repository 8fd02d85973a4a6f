"""SimHash fingerprints of whole texts.

A text's words are its runs of characters other than ASCII white space, with
A-Z lowered. Each run of ``words`` neighbouring words, joined by one space, is
hashed with XXH64; bit i of the fingerprint is set when it is set in more than
half of the hashes. A text with fewer words is one shingle; a null, empty or
blank text has fingerprint zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seed of the shingle hashes.
SEED = 42

#: Shingles hashed before their bits are added up, which bounds memory for long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(ends), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint of a text column; texts reach Python as Arrow batches."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    return of_batch(text.cast("binary"))
