"""Token ids of whole texts against the tokenizer's own; every text here is made up for the tests."""

import random
from array import array
from collections import Counter

import pyarrow as pa
from tokenizers import Tokenizer

from tarmac.llm import packing, tokens
from tarmac.llm.jobs import tokenizer_file


def test_ids_equal_those_of_the_tokenizer():
    rng = random.Random(3)
    letters = "aAzZ09.,'!<|> \t\n\x0b\x1c\x00éÉÑß̱́İıΣσςιК漢½²ªǅ　​ſKsStT\U0001d400\U0001f600"
    texts = [None, "", " ", " a  b ", "don't IT'S x1y2... ..", "İstanbul ΟΔΟΣ. H̱ ι Å <|endoftext|> 한국어."]
    texts += ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(2000)]
    plain = Tokenizer.from_file(tokenizer_file())
    want = [array("I", plain.encode(text or "", add_special_tokens=False).ids).tobytes() for text in texts]
    binary = pa.array([text if text is None else text.encode() for text in texts], pa.binary())
    words = tokens.WordIds(tokenizer_file())
    assert words.encode(binary).to_pylist() == want
    assert words.encode(binary[100:200]).to_pylist() == want[100:200]
    assert len(words.encode(binary[:0])) == 0


def test_words_in_steady_use_are_tokenized_once(monkeypatch):
    rng = random.Random(4)
    steady = ["always", "remembered", "vocabulary"]
    new = ["".join(rng.choices("abcdefghij", k=12)) for _ in range(4000)]
    texts = [" ".join(steady + new[at : at + 200]).encode() for at in range(0, 4000, 200)]
    batches = [pa.record_batch([pa.array([1]), pa.array([text])], names=["id", "text"]) for text in texts]

    monkeypatch.setattr(tokens, "REMEMBERED", 200_000)  # far less than all words take
    tokens.word_ids.cache_clear()
    pieces, met = tokens.word_ids(tokenizer_file()).pieces, Counter()
    tokenize = pieces.tokenize
    monkeypatch.setattr(pieces, "tokenize", lambda piece: met.update([piece]) or tokenize(piece))
    assert sum(batch.num_rows for batch in packing._cut(tokenizer_file(), 2048, 1)(iter(batches))) == len(texts)
    assert [met[word] for word in steady] == [1, 1, 1]
    assert len(pieces) + len(pieces.older) < 2000
