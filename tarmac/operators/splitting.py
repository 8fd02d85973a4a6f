"""Train/test splits, their counts and the data-size gate.

The keyed hash split is a pure function of airport and month, so it does not
depend on partitioning, row order or executor loss, and rows of the same
airport-month always land in the same split. The random split follows
``randomSplit`` semantics (seeded, reproducible for the same partitioning)
but tags rows in one pass instead of scanning the input once per split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.features import is_complete

TRAIN, TEST = "train", "test"
HASH_BUCKETS = 10000


def hash_split_column(
    airport: Column,
    label: Column,
    *,
    seed: int = 42,
    train_fraction: float = 0.7,
) -> Column:
    """'train' or 'test' from the MD5 of ``seed|airport[|label]``.

    The first 8 hex digits of the digest are read as an unsigned integer;
    the row trains when that number modulo 10000 is below the fraction.
    """
    key = F.concat_ws("|", F.lit(str(seed)), airport, label)
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    cut = int(round(train_fraction * HASH_BUCKETS))
    return F.when(F.pmod(h, F.lit(HASH_BUCKETS)) < cut, F.lit(TRAIN)).otherwise(F.lit(TEST))


def hash_split(
    clean: DataFrame, *, seed: int = 42, train_fraction: float = 0.7
) -> DataFrame:
    """Clean feature rows tagged with ``split`` by the keyed hash."""
    return clean.withColumn(
        "split",
        hash_split_column(
            F.col("origin_airport"), F.col("time_label"), seed=seed, train_fraction=train_fraction
        ),
    )


def random_split(clean: DataFrame, *, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Clean feature rows tagged ``train``/``test`` at random with ``weights``."""
    train_share = weights[0] / float(sum(weights))
    return clean.withColumn(
        "split", F.when(F.rand(seed) < train_share, F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def split_counts(split: DataFrame) -> DataFrame:
    """Training rows, test rows and their total, in one aggregate."""
    s = F.col("split")
    return split.agg(
        F.count_if(s == TRAIN).alias("train_rows"),
        F.count_if(s == TEST).alias("test_rows"),
    ).withColumn("total_rows", F.col("train_rows") + F.col("test_rows"))


def label_balance(split: DataFrame) -> DataFrame:
    """Class balance per split and the accuracy of a majority-class predictor.

    Both splits get a row even when empty. The four counts come from one
    global aggregate and are unpivoted, so no rows are shuffled.
    """
    s, y = F.col("split"), F.col("is_delayed") == 1
    counts = split.agg(
        F.count_if(s == TRAIN).alias("train_rows"),
        F.count_if((s == TRAIN) & y).alias("train_delayed"),
        F.count_if(s == TEST).alias("test_rows"),
        F.count_if((s == TEST) & y).alias("test_delayed"),
    )
    rows = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(TRAIN).alias("split"), F.col("train_rows").alias("rows"),
                         F.col("train_delayed").alias("delayed_rows")),
                F.struct(F.lit(TEST).alias("split"), F.col("test_rows").alias("rows"),
                         F.col("test_delayed").alias("delayed_rows")),
            )
        )
    )
    majority = F.greatest(F.col("delayed_rows"), F.col("rows") - F.col("delayed_rows"))
    return rows.withColumn(
        "majority_share", F.try_divide(majority.cast("double"), F.nullif(F.col("rows"), F.lit(0)))
    )


class TooLittleData(RuntimeError):
    """The analysis refuses to run on too few rows or an empty training split."""


def min_rows_gate(
    features: DataFrame,
    minimum: int = 1000,
    *,
    seed: int = 42,
    train_fraction: float = 0.7,
) -> DataFrame:
    """Raw row count, training row count and whether the analysis may run.

    ``features`` holds one row per raw statistics row (before cleaning), so
    both counts come from one aggregate over one scan: every row counts as
    raw, and complete rows that the keyed hash puts in training count as
    training rows.
    """
    split = hash_split_column(
        F.col("origin_airport"), F.col("time_label"), seed=seed, train_fraction=train_fraction
    )
    counts = features.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_complete(features) & (split == TRAIN)).alias("training_rows"),
    )
    return counts.select(
        "raw_rows",
        F.lit(minimum).cast("int").alias("minimum_rows"),
        "training_rows",
        ((F.col("raw_rows") >= minimum) & (F.col("training_rows") > 0)).alias("passed"),
    )


def enforce_gate(gate: DataFrame) -> None:
    """Raise :class:`TooLittleData` when the gate row did not pass."""
    row = gate.first()
    if row is None or not row["passed"]:
        raise TooLittleData(
            f"analysis stopped: {row['raw_rows'] if row else 0} raw rows "
            f"(minimum {row['minimum_rows'] if row else '?'}), "
            f"{row['training_rows'] if row else 0} training rows"
        )


HASH_SPLIT_SQL_EXPR = (
    "CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '42', origin_airport, time_label)), 1, 8)"
    " AS BIGINT) % 10000 < 7000 THEN 'train' ELSE 'test' END"
)


def _clean_sql() -> str:
    from tarmac.operators.features import CLEAN_FEATURE_ROWS_SQL

    return CLEAN_FEATURE_ROWS_SQL


# DuckDB statements over the statistics view; they state what the jobs above return.
HASH_TRAIN_TEST_SPLIT_SQL = f"""
SELECT origin_airport, time_label, carrier_flight_id, is_delayed, {HASH_SPLIT_SQL_EXPR} AS split
FROM ({_clean_sql()}) c
"""

SPLIT_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE split = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS test_rows,
       count(*)::BIGINT AS total_rows
FROM ({HASH_TRAIN_TEST_SPLIT_SQL}) s
"""

LABEL_BALANCE_SQL = f"""
WITH k AS (SELECT 'train' AS split UNION ALL SELECT 'test'),
     s AS (SELECT split, count(*) AS n, count(*) FILTER (WHERE is_delayed = 1) AS d
           FROM ({HASH_TRAIN_TEST_SPLIT_SQL}) h GROUP BY split)
SELECT k.split, coalesce(s.n, 0)::BIGINT AS rows, coalesce(s.d, 0)::BIGINT AS delayed_rows,
       CASE WHEN coalesce(s.n, 0) = 0 THEN NULL ELSE greatest(s.d, s.n - s.d)::DOUBLE / s.n END AS majority_share
FROM k LEFT JOIN s USING (split)
"""

MIN_ROWS_GATE_SQL = f"""
SELECT r.n AS raw_rows, 1000 AS minimum_rows, t.n AS training_rows, r.n >= 1000 AND t.n > 0 AS passed
FROM (SELECT count(*)::BIGINT AS n FROM airport_monthly_stats) r,
     (SELECT count(*)::BIGINT AS n FROM ({HASH_TRAIN_TEST_SPLIT_SQL}) h WHERE split = 'train') t
"""
