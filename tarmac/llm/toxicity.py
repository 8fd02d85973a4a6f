"""Toxicity by a weighted lexicon, matched in one pass with Aho-Corasick.

Texts are folded first: lower case, accents dropped, look-alike letters of other
alphabets and digits that stand for letters replaced, everything else a space.
The lexicon holds word beginnings with a weight each. It starts from a short
list of insults and is extended from labelled documents: beginnings that occur in
far more toxic documents than chance allows. Matches inside exception phrases do
not count. The sum of weights, normalised by length, becomes a score between 0
and 1 through a logistic curve fitted on the same labels.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import durable

#: Letters of other alphabets, digits and signs that are used for Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "8": "b", "@": "a", "$": "s",
}

#: Insults known without labels, as folded word beginnings.
INSULTS = (
    "idiot", "moron", "stupid", "imbecil", "worthless", "pathetic", "disgusting", "scum", "loser", "trash", "clown",
    "retard", "bitch", "bastard", "asshole", "fuck", "cunt", "whore", "slut", "dumbass", "kill yourself",
)

#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = (
    "trash can", "trash bag", "trash bin", "trash collection", "clown fish", "clownfish", "class clown", "scum bucket",
    "sore loser rule", "loser bracket", "losers bracket", "stupid question", "idiot proof", "idiot light",
)

#: Labelled documents used for fitting, at most, about.
SAMPLE_ROWS = 20_000

#: Lengths of the word beginnings that may enter the lexicon.
SHORTEST, LONGEST = 3, 10

#: Toxic documents that a learned beginning occurs in, at least.
LEAST_DOCS = 5

#: Chance that any beginning enters the lexicon by accident.
MISTAKE = 0.01

#: Weight of a known insult, and of its counts against those of the labels.
KNOWN_WEIGHT = 4.0


class _Fold(dict):
    """Translation table that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        plain = unicodedata.normalize("NFKD", char)
        kept = "".join(LOOKALIKES.get(c, c) for c in plain.lower() if not unicodedata.combining(c))
        if unicodedata.category(char) in ("Cf", "Mn"):
            folded = None  # zero-width characters and loose accents vanish
        else:
            folded = kept if kept.isalpha() else " "
        self[code] = folded
        return folded


_FOLD = _Fold()


def fold(text: str) -> str:
    """Folded words, each with one space before it, and a space at the end."""
    return f" {' '.join(text.translate(_FOLD).split())} "


def beginnings(folded: str) -> set[str]:
    """All word beginnings of a folded text that may enter the lexicon."""
    words = set(folded.split())
    return {word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


@dataclass(frozen=True)
class Lexicon:
    """Weights by folded word beginning, and the curve from normalised weight to score."""

    weights: tuple[tuple[str, float], ...] = tuple((word, KNOWN_WEIGHT) for word in INSULTS)
    intercept: float = -3.0
    slope: float = 2.0

    def score(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * strength, -30, 30)))


@lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in EXCEPTIONS:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    for word, weight in weights:
        automaton.add_word(f" {word}", (len(word) + 1, weight))
    automaton.make_automaton()
    return automaton


def strength(text: str | None, weights: tuple[tuple[str, float], ...]) -> float:
    """Sum of matched weights per thousand words, on a logarithmic scale; 0 for no match."""
    folded = fold(text or "")
    hits, harmless = [], []
    for end, (length, weight) in _automaton(weights).iter(folded):
        if weight is None:
            harmless.append((end - length + 1, end))
        else:
            hits.append((end - length + 1, weight))
    if harmless:
        at = 0
        kept = []
        for start, weight in sorted(hits):
            while at < len(harmless) and harmless[at][1] <= start:
                at += 1
            if at == len(harmless) or start < harmless[at][0]:
                kept.append((start, weight))
        hits = kept
    total = sum(weight for _, weight in hits)
    return math.log1p(1000 * total / (folded.count(" ") + 20)) if total > 0 else 0.0


def _strength_column(text: Column, weights: tuple[tuple[str, float], ...]) -> Column:
    @F.pandas_udf("double")
    def strengths(texts: pd.Series) -> pd.Series:
        return pd.Series([strength(text, weights) for text in texts], dtype=float)

    return strengths(text)


def _document_counts(labelled: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """(word, docs): documents that each beginning occurs in; of ``wanted`` ones only, if given."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        for batch in batches:
            for text in batch["text"].dropna():
                found = beginnings(fold(text))
                for word in found if wanted is None else found & wanted:
                    counts[word] = counts.get(word, 0) + 1
        words = pd.Series(list(counts), dtype=object)
        yield pd.DataFrame({"word": words, "docs": pd.Series(list(counts.values()), dtype="int64")})

    partial = labelled.select("text").mapInPandas(count, "word string, docs long")
    return partial.groupBy("word").agg(F.sum("docs").alias("docs"))


def _evidence(a: np.ndarray, b: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Log-likelihood ratio of two document shares against one common share."""

    def part(hits: np.ndarray, docs: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return hits * np.log(share) + (docs - hits) * np.log(1 - share)

    common = (a + b) / (toxic + clean)
    return part(a, toxic, a / toxic) + part(b, clean, b / clean) - part(a, toxic, common) - part(b, clean, common)


def _learned_weights(toxic: DataFrame, clean: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    rows = _document_counts(toxic, None).filter(F.col("docs") >= LEAST_DOCS).toPandas()
    if rows.empty or not n_clean:
        return {}
    among_clean = _document_counts(clean, frozenset(rows["word"])).toPandas().set_index("word")["docs"]
    a = rows["docs"].to_numpy(float)
    b = rows["word"].map(among_clean).fillna(0).to_numpy(float)
    found = _evidence(a, b, n_toxic, n_clean)
    weight = np.log((a + 0.5) / (n_toxic + 1)) - np.log((b + 0.5) / (n_clean + 1))
    telling = (weight > 2) & (found > math.log(len(rows) / MISTAKE))
    words, strong = rows["word"].tolist(), np.round(np.log(np.maximum(found, 1)), 1)
    order = sorted(np.flatnonzero(telling), key=lambda at: (-strong[at], -len(words[at]), words[at]))
    chosen: dict[str, float] = {}
    inner: set[str] = set()
    for at in order:  # the longest of a word's strongest beginnings stands for the others
        word = words[at]
        if word not in inner and not any(word[:n] in chosen for n in range(SHORTEST, len(word) + 1)):
            chosen[word] = float(weight[at])
            inner.update(word[:n] for n in range(SHORTEST, len(word)))
    return chosen


def _curve(x: np.ndarray, y: np.ndarray, start: Lexicon) -> tuple[float, float]:
    """Logistic fit by Newton's method, held near the starting curve while labels are few."""
    prior = np.array([start.intercept, start.slope])
    beta, design = prior.copy(), np.column_stack([np.ones_like(x), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - (beta - prior)
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learns weights and the score curve from rows (id, text, toxic).

    Uses all rows up to about ``sample_rows``, else those with the smallest hashes
    of their ids. Rows without a 0/1 label or text are passed over. With no
    labels, the built-in insults and curve remain.
    """
    usable = labelled.filter("toxic in (0, 1) and text is not null").select("id", "text", F.col("toxic").cast("int"))
    share = sample_rows / max(sample_rows, usable.count())
    in_sample = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    picked = durable(usable.filter(in_sample).drop("id"))
    toxic, clean = picked.filter("toxic = 1"), picked.filter("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    base = Lexicon()
    if not n_toxic:
        return base
    learned = _learned_weights(toxic, clean, n_toxic, n_clean)
    known = {w: v for w, v in base.weights if not any(w.startswith(x) or x.startswith(w) for x in learned)}
    weights = tuple(sorted((known | learned).items()))
    points = picked.select(_strength_column(F.col("text"), weights).alias("x"), "toxic").toPandas()
    intercept, slope = _curve(points["x"].to_numpy(), points["toxic"].to_numpy(float), base)
    return Lexicon(weights, intercept, slope)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a whole text; null and empty texts score like texts without a match."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(lexicon.score(np.array([strength(text, lexicon.weights) for text in texts], dtype=float)))

    return scores(text)
