"""Delay by cause and by carrier, from the statistics export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAUSES = ("carrier", "late_aircraft", "national_aviation_system", "security", "weather")


def delay_causes_by_airport_year(stats: DataFrame) -> DataFrame:
    """Delays and delay minutes of each cause per airport and year, with totals over years, airports and both.

    A null ``time_year`` or ``airport_code`` marks a total. Rows that repeat in full
    count once. Sums per airport and year come first, and totals are made of them,
    so that only these few rows are multiplied for the grouping sets.
    """
    counters = [f"{kind}_{cause}" for cause in CAUSES for kind in ("delays", "minutes")]
    source = lambda name: name.replace("delays_", "statistics_of_delays_").replace("minutes_", "statistics_minutes_delayed_")
    once = stats.distinct().filter(F.col("airport_code").isNotNull() & F.col("time_year").isNotNull())
    yearly = once.groupBy("airport_code", "time_year").agg(
        *[F.sum(F.coalesce(source(name), F.lit(0))).alias(name) for name in counters]
    )
    sums = yearly.cube("airport_code", "time_year").agg(*[F.sum(name).alias(name) for name in counters])
    total = sum((F.col(f"minutes_{cause}") for cause in CAUSES[1:]), F.col(f"minutes_{CAUSES[0]}"))
    rows = [
        F.struct(
            F.lit(cause).alias("cause"), F.col(f"delays_{cause}").alias("delays"), F.col(f"minutes_{cause}").alias("minutes"),
            F.when(total > 0, F.col(f"minutes_{cause}") / total).alias("minutes_share"),
        )
        for cause in CAUSES
    ]
    return sums.select("airport_code", "time_year", F.inline(F.array(*rows)))


def carrier_names(listed: Column) -> Column:
    """The carriers of a list, each once.

    Names are separated by commas. A comma before ``Inc.`` alone belongs to the
    name and is written with one space. Spaces around names go, and runs of them become one.
    """
    parts = F.split(listed, r",(?! *Inc\. *(?:,|\z))")
    tidy = lambda name: F.trim(F.regexp_replace(F.regexp_replace(name, ",", ", "), " +", " "))
    return F.array_distinct(F.filter(F.transform(parts, tidy), lambda name: name != ""))


def carrier_share_by_airport(stats: DataFrame) -> DataFrame:
    """Months listed and the share of delay minutes due to carriers, per airport and carrier it lists.

    Rows that repeat in full count once.
    """
    carrier, total = F.col("statistics_minutes_delayed_carrier"), F.col("statistics_minutes_delayed_total")
    both = carrier.isNotNull() & total.isNotNull()
    listed = stats.distinct().filter(F.col("airport_code").isNotNull()).select(
        "airport_code", "time_label", F.when(both, carrier).alias("of_carrier"), F.when(both, total).alias("of_all"),
        F.explode(carrier_names(F.col("statistics_carriers_names"))).alias("carrier"),
    )
    sums = listed.groupBy("airport_code", "carrier").agg(
        F.count_distinct("time_label").alias("months_listed"), F.sum("of_carrier").alias("part"), F.sum("of_all").alias("whole")
    )
    share = F.when(F.col("whole") > 0, F.col("part") / F.col("whole"))
    return sums.select("airport_code", "carrier", "months_listed", share.alias("carrier_delay_share"))


# DuckDB statements over the statistics view; they state what the jobs above return.
DELAY_CAUSES_BY_AIRPORT_YEAR_SQL = f"""
WITH d AS (
  SELECT DISTINCT * FROM airport_monthly_stats WHERE airport_code IS NOT NULL AND time_year IS NOT NULL
), c AS (
  {" UNION ALL ".join(
      f"SELECT airport_code, time_year, '{cause}' AS cause, coalesce(statistics_of_delays_{cause}, 0) AS n, "
      f"coalesce(statistics_minutes_delayed_{cause}, 0) AS m FROM d" for cause in CAUSES)}
), g AS (
  SELECT airport_code, time_year, cause, sum(n)::BIGINT AS delays, sum(m)::BIGINT AS minutes
  FROM c GROUP BY GROUPING SETS ((airport_code, time_year, cause), (airport_code, cause), (time_year, cause), (cause))
)
SELECT *, CASE WHEN sum(minutes) OVER w > 0 THEN minutes / sum(minutes) OVER w END AS minutes_share
FROM g WINDOW w AS (PARTITION BY airport_code, time_year)
"""

CARRIER_SHARE_BY_AIRPORT_SQL = r"""
WITH d AS (
  SELECT DISTINCT * FROM airport_monthly_stats WHERE airport_code IS NOT NULL
), n AS (  -- a tab stands for a comma inside a name
  SELECT *, unnest(list_distinct(list_transform(
      string_split(regexp_replace(statistics_carriers_names || ',', ', *Inc\. *,', E'\t Inc.,', 'g'), ','),
      lambda x: trim(regexp_replace(replace(x, E'\t', ','), ' +', ' ', 'g'))))) AS carrier
  FROM d
)
SELECT airport_code, carrier, count(DISTINCT time_label)::BIGINT AS months_listed,
       CASE WHEN sum(t) > 0 THEN sum(c)::DOUBLE / sum(t) END AS carrier_delay_share
FROM (SELECT *, CASE WHEN statistics_minutes_delayed_total IS NOT NULL THEN statistics_minutes_delayed_carrier END AS c,
             CASE WHEN statistics_minutes_delayed_carrier IS NOT NULL THEN statistics_minutes_delayed_total END AS t FROM n) x
WHERE carrier <> '' GROUP BY ALL
"""
