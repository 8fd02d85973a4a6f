"""URL filter: rules for hosts and paths, and a model for URLs that no rule covers.

The model is a logistic regression on the hashed character n-grams of host and
path, trained on a small table of labelled URLs. Rules and model are column
expressions and MLlib transformers, so that pages are judged where they lie,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.models import saved_and_reloaded
from tarmac.session import run_dir

ALLOW, BLOCK = "allow", "block"

#: Lengths of the character runs that the model looks at.
LENGTHS = (3, 4)

#: Places that n-grams are hashed to.
PLACES = 1 << 16

#: Probability from which a URL is unwanted.
UNWANTED = 0.5


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """The host of a URL in lower case: from ``://`` to the path, query or fragment; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """The path of a URL, with its first slash, up to query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower(text: Column) -> Column:
    """ASCII letters in lower case; others stay."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def matching_rule(host_: Column, path_: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    Rules are part of the query plan: a short list, not a table.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):  # later ones win
        fits = ((host_ == rule.host) | host_.endswith("." + rule.host)) & path_.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: Column, mark: str) -> Column:
    """Marked character runs of a text with its ends; host and path share no runs."""

    def runs(letters: Column) -> Column:
        found = []
        for length in LENGTHS:
            starts = F.sequence(F.lit(1), F.greatest(F.size(letters) - length + 1, F.lit(1)))
            found.append(F.transform(starts, lambda at: F.concat(F.lit(mark), F.array_join(F.slice(letters, at, length), ""))))
        return F.concat(*found)

    # inside a lambda, the letters are split once and not for every run
    return F.get(F.transform(F.array(F.split(F.concat(F.lit("^"), text, F.lit("$")), "")), runs), F.lit(0))


def _with_grams(urls: DataFrame, url: Column) -> DataFrame:
    """Digits stand for each other, so that numbers of pages tell nothing."""
    shape = F.regexp_replace(path(url), "[0-9]+", "0")
    return urls.withColumn("_grams", F.concat(_grams(host(url), "h"), _grams(shape, "p")))


@dataclass(frozen=True)
class UrlModel:
    """The probability that a URL is unwanted: a fitted model, or one value for all."""

    fitted: PipelineModel | None
    constant: float = 0.0

    def score(self, urls: DataFrame, url_col: str, name: str = "unwanted") -> DataFrame:
        """``urls`` with the probability as column ``name``."""
        if self.fitted is None:
            return urls.withColumn(name, F.lit(self.constant))
        scored = self.fitted.transform(_with_grams(urls, F.col(url_col)))
        return scored.select(*[F.col(f"`{c}`") for c in urls.columns], vector_to_array("_probability")[1].alias(name))


def fit(labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted", iterations: int = 30) -> UrlModel:
    """Trains on labelled URLs: 1 for unwanted, 0 for wanted; other labels are left out.

    Both kinds weigh the same in total, whatever their numbers.
    With one kind of label only, every URL gets that label's probability; an
    empty table calls every URL wanted.
    """
    rows = labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")).filter("label in (0, 1)")
    kinds = dict(rows.groupBy("label").count().collect())  # two at most
    if len(kinds) < 2:
        return UrlModel(None, max(kinds, default=0.0))
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, kinds[0.0] / kinds[1.0]).otherwise(1.0))
    hashing = HashingTF(numFeatures=PLACES, binary=True, inputCol="_grams", outputCol="_features")
    regression = LogisticRegression(
        featuresCol="_features", labelCol="label", weightCol="weight", probabilityCol="_probability", rawPredictionCol="_raw",
        predictionCol="_prediction", maxIter=iterations, regParam=0.01,
    )
    model: LogisticRegressionModel = regression.fit(hashing.transform(_with_grams(rows, F.col("url"))))
    model = saved_and_reloaded(model, f"{run_dir(labelled.sparkSession, 'url-model')}/regression")
    return UrlModel(PipelineModel([hashing, model]))


def judge(urls: DataFrame, url_col: str, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``unwanted`` and ``verdict``.

    ``rule`` names the longest rule that fits, and its verdict holds. Where none
    fits, ``rule`` is null and the model decides; ``unwanted`` is its probability
    for every row. A null URL, or one without ``://``, has an empty host and path.
    All rows stay, repeated ones too. Columns of ``urls`` with these names are replaced.
    """
    plain = urls.drop("host", "path", "rule", "unwanted", "verdict")
    scored = model.score(plain, url_col)
    parts = scored.withColumn("host", host(F.col(url_col))).withColumn("path", path(F.col(url_col)))
    found = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    guess = F.when(F.col("unwanted") >= UNWANTED, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("_rule.verdict", guess).alias("verdict")
    return found.select(*[F.col(f"`{c}`") for c in plain.columns], "host", "path", "_rule.rule", "unwanted", verdict)
