"""Delay features, cleaning and the counts the analysis reports.

A feature row is derived from one statistics row by a single projection, so
it runs inside one whole-stage-codegen span on batch and streaming input
alike. Cleaning is a filter on computed columns; it cannot reach the scan,
but only the nine statistics columns it reads are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.functions import measures
from tarmac.schema import FEATURE_COLUMNS, MODEL_COLUMNS


def delay_features(
    stats: DataFrame,
    *,
    code: str = "airport_code",
    carriers: str = "statistics_carriers_names",
    label: str = "time_label",
    month: str = "time_month",
    flights: str = "statistics_flights_total",
    cancelled: str = "statistics_flights_cancelled",
    minutes: str = "statistics_minutes_delayed_total",
    carrier_minutes: str = "statistics_minutes_delayed_carrier",
    nas_minutes: str = "statistics_minutes_delayed_national_aviation_system",
    threshold: float = measures.DELAY_THRESHOLD_MINUTES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Label, regression target and five numeric features per statistics row.

    Input column names are parameters so the same rules apply to the export,
    to decoded messages and to stored records. ``keep`` passes extra columns
    (such as message positions) through in front of the features.
    """
    m, fl = F.col(minutes), F.col(flights)
    avg = measures.avg_delay_per_flight(m, fl)
    return stats.select(
        *[F.col(c) for c in keep],
        F.col(code).alias("origin_airport"),
        F.col(label).alias("time_label"),
        F.col(carriers).alias("carrier_flight_id"),
        measures.delay_label(avg, threshold).alias("is_delayed"),
        m.cast("double").alias("delay_minutes_target"),
        avg.alias("avg_delay_per_flight"),
        measures.cancellation_ratio(F.col(cancelled), fl).alias("cancellation_ratio"),
        measures.nas_delay_ratio(F.col(nas_minutes), m).alias("nas_delay_ratio"),
        measures.carrier_delay_ratio(F.col(carrier_minutes), m).alias("carrier_delay_ratio"),
        F.col(month).cast("double").alias("month_feature"),
    )


def is_complete(df: DataFrame, columns: list[str] = MODEL_COLUMNS) -> Column:
    """True when none of ``columns`` of ``df`` is NULL (or NaN, for floating-point columns)."""
    types = dict(df.dtypes)
    checks = []
    for c in columns:
        col = F.col(c)
        checks.append(col.isNotNull() & ~F.isnan(col) if types.get(c) in ("double", "float") else col.isNotNull())
    out = checks[0]
    for check in checks[1:]:
        out = out & check
    return out


def clean_feature_rows(
    features: DataFrame, observation: Observation | None = None, columns: list[str] = MODEL_COLUMNS
) -> DataFrame:
    """Feature rows with none of ``columns`` (by default the nine model columns) NULL or NaN.

    When ``observation`` is given, the number of kept rows is recorded as
    ``kept_rows`` while the result is computed, without a separate count job.
    """
    kept = features.filter(is_complete(features, columns))
    if observation is not None:
        kept = kept.observe(observation, F.count(F.lit(1)).alias("kept_rows"))
    return kept


def delayed_airport_months(clean: DataFrame) -> DataFrame:
    """Clean rows averaging strictly more than the threshold, with delay shares."""
    return clean.filter(F.col("is_delayed") == 1).select(
        "origin_airport",
        "time_label",
        "avg_delay_per_flight",
        "carrier_delay_ratio",
        "nas_delay_ratio",
    )


def cleaning_counts(features: DataFrame) -> DataFrame:
    """Rows read, kept, dropped and delayed, in one pass over the features."""
    complete = is_complete(features)
    counts = features.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(complete).alias("kept_rows"),
        F.count_if(complete & (F.col("is_delayed") == 1)).alias("delayed_rows"),
    )
    return counts.select(
        "raw_rows",
        "kept_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
        "delayed_rows",
    )


# DuckDB statements over the table views; they state what the jobs above return.
DELAY_FEATURES_SQL = """
SELECT airport_code AS origin_airport,
       time_label,
       statistics_carriers_names AS carrier_flight_id,
       CASE WHEN statistics_minutes_delayed_total::DOUBLE
                 / nullif(coalesce(statistics_flights_total, 1), 0) > 15.0
            THEN 1 ELSE 0 END::INTEGER AS is_delayed,
       statistics_minutes_delayed_total::DOUBLE AS delay_minutes_target,
       statistics_minutes_delayed_total::DOUBLE
           / nullif(coalesce(statistics_flights_total, 1), 0) AS avg_delay_per_flight,
       statistics_flights_cancelled::DOUBLE
           / nullif(coalesce(statistics_flights_total, 1), 0) AS cancellation_ratio,
       statistics_minutes_delayed_national_aviation_system::DOUBLE
           / CASE WHEN statistics_minutes_delayed_total > 0
                  THEN statistics_minutes_delayed_total ELSE 1 END AS nas_delay_ratio,
       statistics_minutes_delayed_carrier::DOUBLE
           / CASE WHEN statistics_minutes_delayed_total > 0
                  THEN statistics_minutes_delayed_total ELSE 1 END AS carrier_delay_ratio,
       time_month::DOUBLE AS month_feature
FROM airport_monthly_stats
"""

CLEAN_FEATURE_ROWS_SQL = f"""
SELECT * FROM ({DELAY_FEATURES_SQL}) f
WHERE origin_airport IS NOT NULL AND carrier_flight_id IS NOT NULL
  AND delay_minutes_target IS NOT NULL AND avg_delay_per_flight IS NOT NULL
  AND cancellation_ratio IS NOT NULL AND nas_delay_ratio IS NOT NULL
  AND carrier_delay_ratio IS NOT NULL AND month_feature IS NOT NULL
  AND NOT isnan(delay_minutes_target) AND NOT isnan(avg_delay_per_flight)
  AND NOT isnan(cancellation_ratio) AND NOT isnan(nas_delay_ratio)
  AND NOT isnan(carrier_delay_ratio) AND NOT isnan(month_feature)
"""

DELAYED_AIRPORT_MONTHS_SQL = f"""
SELECT origin_airport, time_label, avg_delay_per_flight, carrier_delay_ratio, nas_delay_ratio
FROM ({CLEAN_FEATURE_ROWS_SQL}) c
WHERE is_delayed = 1
"""

CLEANING_COUNTS_SQL = f"""
SELECT r.n AS raw_rows, k.n AS kept_rows, r.n - k.n AS dropped_rows, k.d AS delayed_rows
FROM (SELECT count(*)::BIGINT AS n FROM airport_monthly_stats) r,
     (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE is_delayed = 1)::BIGINT AS d
      FROM ({CLEAN_FEATURE_ROWS_SQL}) c) k
"""

__all__ = [
    "FEATURE_COLUMNS",
    "clean_feature_rows",
    "cleaning_counts",
    "delay_features",
    "delayed_airport_months",
    "is_complete",
]
