"""Checks of the statistics export before it is published or analysed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.months import month_number
from tarmac.operators.causes import CAUSES
from tarmac.schema import STATS_COLUMNS

COUNTERS = [c for c in STATS_COLUMNS if c.startswith("statistics_") and c != "statistics_carriers_names"]

RULES = ("key", "month", "negative", "flights", "delays", "minutes", "conflict")


def _sum(names: list[str]) -> Column:
    return sum((F.col(name) for name in names[1:]), F.col(names[0]))


def row_rules() -> dict[str, Column]:
    """The rules that a row breaks by itself. A null operand breaks none but ``key``."""
    month = month_number(F.col("time_label"))
    other_year, other_month = F.col("time_year") != F.floor(month / 12), F.col("time_month") != month % 12 + 1
    no = F.lit(False)
    negative = no
    for name in COUNTERS:
        negative = negative | F.coalesce(F.col(name) < 0, no)
    flights = _sum([f"statistics_flights_{kind}" for kind in ("cancelled", "delayed", "diverted", "on_time")])
    return {
        "key": F.col("airport_code").isNull() | month.isNull(),
        "month": F.coalesce(other_year, no) | F.coalesce(other_month, no),
        "negative": negative,
        "flights": flights != F.col("statistics_flights_total"),
        "delays": _sum([f"statistics_of_delays_{cause}" for cause in CAUSES]) != F.col("statistics_flights_delayed"),
        "minutes": _sum([f"statistics_minutes_delayed_{cause}" for cause in CAUSES]) != F.col("statistics_minutes_delayed_total"),
    }


def with_broken_rules(stats: DataFrame) -> DataFrame:
    """``stats`` with ``broken_rules``, the names of the rules each row breaks, in the order of ``RULES``.

    ``conflict`` holds for rows that share an airport code and time label with a row
    that differs in some column. Such keys are found by one aggregate that compares the
    least and greatest row; verbatim copies do not conflict.
    """
    key = ["airport_code", "time_label"]
    row = F.struct(*[c for c in stats.columns if c not in key])
    keyed = F.col("airport_code").isNotNull() & F.col("time_label").isNotNull()
    spread = stats.filter(keyed).groupBy(*key).agg(F.min(row).alias("least"), F.max(row).alias("most"))
    conflicts = spread.filter("least <> most").select(*key, F.lit(True).alias("_conflict"))
    broken = row_rules() | {"conflict": F.col("_conflict")}
    names = F.filter(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in RULES]), lambda name: name.isNotNull())
    return stats.join(conflicts, key, "left").select(*stats.columns, names.alias("broken_rules"))


def rows_per_rule(checked: DataFrame) -> DataFrame:
    """How many rows break each rule."""
    return checked.select(F.explode("broken_rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


# A DuckDB statement over the statistics view; it states which rows are bad and why.
VALIDATE_STATISTICS_EXPORT_SQL = f"""
WITH t AS (
  SELECT *, regexp_extract(time_label, '^([0-9]{{4}})(/[0-9]{{1,2}}|-[0-9]{{2}})$', ['y', 'm']) AS l,
         md5(s::VARCHAR) AS whole
  FROM airport_monthly_stats s
), p AS (
  SELECT *, CASE WHEN l.y <> '' AND substr(l.m, 2)::INT BETWEEN 1 AND 12 THEN l.y::INT END AS y, try_cast(substr(l.m, 2) AS INT) AS m,
         count(DISTINCT whole) OVER (PARTITION BY airport_code, time_label) AS versions
  FROM t
), b AS (
  SELECT airport_code, time_label, list_filter([
    CASE WHEN airport_code IS NULL OR y IS NULL THEN 'key' END,
    CASE WHEN y IS NOT NULL AND (coalesce(time_year <> y, false) OR coalesce(time_month <> m, false)) THEN 'month' END,
    CASE WHEN least({", ".join(COUNTERS)}) < 0 THEN 'negative' END,
    CASE WHEN statistics_flights_cancelled + statistics_flights_delayed + statistics_flights_diverted
              + statistics_flights_on_time <> statistics_flights_total THEN 'flights' END,
    CASE WHEN {" + ".join(f"statistics_of_delays_{c}" for c in CAUSES)} <> statistics_flights_delayed THEN 'delays' END,
    CASE WHEN {" + ".join(f"statistics_minutes_delayed_{c}" for c in CAUSES)} <> statistics_minutes_delayed_total THEN 'minutes' END,
    CASE WHEN airport_code IS NOT NULL AND time_label IS NOT NULL AND versions > 1 THEN 'conflict' END
  ], lambda x: x IS NOT NULL) AS broken_rules
  FROM p
)
SELECT * FROM b WHERE len(broken_rules) > 0
"""
