"""Category indexes, unseen categories and scaler statistics as tables.

These tables explain what the fitted encoders hold, computed with plain
DataFrame aggregates so they stay distributed however many categories there
are: the index of a value follows the order (training rows descending, value
ascending) and is assigned by a range-partitioned sort, not a single-task
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import consecutive_index
from tarmac.operators.splitting import TEST, TRAIN
from tarmac.schema import CATEGORY_COLUMNS, VECTOR_SLOTS


def category_values(train: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` in training rows with their row counts."""
    return (
        train.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("training_rows"))
    )


def category_index(train: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Index of every training value per column: most frequent first, ties by value.

    Values compare exactly, in code-point order (Spark compares strings by
    their UTF-8 bytes, which orders like code points).
    """
    out = None
    for column in columns:
        values = category_values(train, column)
        indexed = consecutive_index(
            values, [F.col("training_rows").desc(), F.col("value").asc()], "category_index"
        ).select(
            F.lit(column).alias("column_name"),
            "value",
            "training_rows",
            F.col("category_index").cast("double"),
        )
        out = indexed if out is None else out.unionByName(indexed)
    return out


def unseen_category_rows(split: DataFrame) -> DataFrame:
    """Test rows whose airport or carrier list never occurs in training rows.

    Each flag comes from a left join with the distinct training values of its
    column; the value side is bounded by the number of categories, and the
    join strategy (broadcast or sort-merge) is chosen at run time from its
    measured size.
    """
    train = split.filter(F.col("split") == TRAIN)
    test = split.filter(F.col("split") == TEST)
    airports = train.select(F.col("origin_airport").alias("_a")).distinct().withColumn("_seen_a", F.lit(True))
    carriers = train.select(F.col("carrier_flight_id").alias("_c")).distinct().withColumn("_seen_c", F.lit(True))
    flagged = (
        test.join(airports, test["origin_airport"] == airports["_a"], "left")
        .join(carriers, test["carrier_flight_id"] == carriers["_c"], "left")
        .select(
            "origin_airport",
            "time_label",
            "carrier_flight_id",
            F.col("_seen_a").isNull().alias("unseen_airport"),
            F.col("_seen_c").isNull().alias("unseen_carriers"),
        )
    )
    return flagged.filter(F.col("unseen_airport") | F.col("unseen_carriers"))


def approx_category_cardinality(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct airports and carrier lists, one pass."""
    est = clean.agg(
        *[F.approx_count_distinct(c, rsd).alias(c) for c in CATEGORY_COLUMNS]
    )
    return est.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_values"))
                    for c in CATEGORY_COLUMNS
                ]
            )
        )
    )


def scaler_statistics(indexed_train: DataFrame, slots=VECTOR_SLOTS) -> DataFrame:
    """Training rows and sample standard deviation of every vector slot.

    ``indexed_train`` holds training rows with the category index columns.
    One aggregate computes all slots; the result is unpivoted to a row per
    slot.
    """
    agg = indexed_train.agg(
        F.count(F.lit(1)).alias("training_rows"),
        *[F.stddev_samp(F.col(s).cast("double")).alias(f"_sd{i}") for i, s in enumerate(slots)],
    )
    rows = [
        F.struct(
            F.lit(i).alias("slot"),
            F.lit(s).alias("slot_name"),
            F.col("training_rows").alias("training_rows"),
            F.col(f"_sd{i}").alias("std_dev"),
        )
        for i, s in enumerate(slots)
    ]
    return agg.select(F.inline(F.array(*rows)))


def _split_sql() -> str:
    from tarmac.operators.splitting import HASH_TRAIN_TEST_SPLIT_SQL

    return HASH_TRAIN_TEST_SPLIT_SQL


# DuckDB statements over the statistics view; they state what the jobs above return.
CATEGORY_INDEX_SQL = f"""
WITH t AS (SELECT * FROM ({_split_sql()}) h WHERE split = 'train'),
v AS (
  SELECT 'origin_airport' AS column_name, origin_airport AS value, count(*) AS n
  FROM t WHERE origin_airport IS NOT NULL GROUP BY origin_airport
  UNION ALL
  SELECT 'carrier_flight_id', carrier_flight_id, count(*)
  FROM t WHERE carrier_flight_id IS NOT NULL GROUP BY carrier_flight_id
)
SELECT column_name, value, n::BIGINT AS training_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::DOUBLE AS category_index
FROM v
"""

UNSEEN_CATEGORY_TEST_ROWS_SQL = f"""
WITH h AS ({_split_sql()}),
a AS (SELECT DISTINCT origin_airport FROM h WHERE split = 'train'),
c AS (SELECT DISTINCT carrier_flight_id FROM h WHERE split = 'train')
SELECT h.origin_airport, h.time_label, h.carrier_flight_id,
       h.origin_airport NOT IN (SELECT origin_airport FROM a) AS unseen_airport,
       h.carrier_flight_id NOT IN (SELECT carrier_flight_id FROM c) AS unseen_carriers
FROM h
WHERE h.split = 'test'
  AND (h.origin_airport NOT IN (SELECT origin_airport FROM a)
       OR h.carrier_flight_id NOT IN (SELECT carrier_flight_id FROM c))
"""


def _clean_sql() -> str:
    from tarmac.operators.features import CLEAN_FEATURE_ROWS_SQL

    return CLEAN_FEATURE_ROWS_SQL


def _hash_split_expr() -> str:
    from tarmac.operators.splitting import HASH_SPLIT_SQL_EXPR

    return HASH_SPLIT_SQL_EXPR


SCALER_FIT_STATISTICS_SQL = f"""
WITH t AS (SELECT * FROM ({_clean_sql()}) c WHERE {_hash_split_expr()} = 'train'),
idx AS ({CATEGORY_INDEX_SQL}),
r AS (
  SELECT a.category_index AS origin_index, k.category_index AS carrier_index, t.*
  FROM t
  JOIN idx a ON a.column_name = 'origin_airport' AND a.value = t.origin_airport
  JOIN idx k ON k.column_name = 'carrier_flight_id' AND k.value = t.carrier_flight_id
)
SELECT 0 AS slot, 'origin_index' AS slot_name, count(*)::BIGINT AS training_rows, stddev_samp(origin_index) AS std_dev FROM r
UNION ALL SELECT 1, 'carrier_index', count(*)::BIGINT, stddev_samp(carrier_index) FROM r
UNION ALL SELECT 2, 'avg_delay_per_flight', count(*)::BIGINT, stddev_samp(avg_delay_per_flight) FROM r
UNION ALL SELECT 3, 'cancellation_ratio', count(*)::BIGINT, stddev_samp(cancellation_ratio) FROM r
UNION ALL SELECT 4, 'nas_delay_ratio', count(*)::BIGINT, stddev_samp(nas_delay_ratio) FROM r
UNION ALL SELECT 5, 'carrier_delay_ratio', count(*)::BIGINT, stddev_samp(carrier_delay_ratio) FROM r
UNION ALL SELECT 6, 'month_feature', count(*)::BIGINT, stddev_samp(month_feature) FROM r
"""
