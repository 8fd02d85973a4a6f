"""Airport statistics along the calendar: averages per month, unusual months and gaps.

Windows here run over the months of one airport. Rows are added up per airport and
month first, so a window never holds more rows than the calendar has months,
however many rows an airport has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.months import month_label, month_number

#: Months before a month that tell what is usual, and how many of them must have an average.
BASELINE_MONTHS, LEAST_MONTHS = 12, 6


def airport_months(stats: DataFrame) -> DataFrame:
    """(airport_code, month, flights, minutes, average) per airport and calendar month.

    ``average`` is the delay per flight over all rows of the month, repeated ones
    included; it is null without flights. Rows that lack a code, a month or one
    of the totals are left out.
    """
    rows = stats.select(
        "airport_code", month_number(F.col("time_label")).alias("month"),
        F.col("statistics_flights_total").alias("flights"), F.col("statistics_minutes_delayed_total").alias("minutes"),
    ).dropna()
    sums = rows.groupBy("airport_code", "month").agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
    return sums.withColumn("average", F.when(F.col("flights") > 0, F.col("minutes") / F.col("flights")))


def unusual_delay_months(stats: DataFrame, deviations: float = 3.0, least_minutes: float = 1.0) -> DataFrame:
    """Airport-months whose delay per flight lies far above the same airport's preceding twelve months.

    The baseline is a range over calendar months, so a gap shortens it and is not
    filled from older months. Fewer than six averages make no baseline.
    """
    year = Window.partitionBy("airport_code").orderBy("month").rangeBetween(-BASELINE_MONTHS, -1)
    known = airport_months(stats).filter(F.col("average").isNotNull())
    compared = known.select(
        "airport_code", "month", "average",
        F.count("average").over(year).alias("baseline_months"),
        F.avg("average").over(year).alias("baseline_mean"),
        F.stddev_samp("average").over(year).alias("baseline_deviation"),
    )
    above = F.col("average") - F.col("baseline_mean")
    unusual = (above > deviations * F.col("baseline_deviation")) & (above > least_minutes)
    return compared.filter((F.col("baseline_months") >= LEAST_MONTHS) & unusual).select(
        "airport_code", month_label(F.col("month")).alias("month"), F.col("average").alias("avg_delay_per_flight"),
        "baseline_months", "baseline_mean", "baseline_deviation",
    )


def _months_with_rows(rows: DataFrame) -> DataFrame:
    return rows.select("airport_code", month_number(F.col("time_label")).alias("month")).dropna().distinct()


def missing_airport_months(stats: DataFrame, decoded: DataFrame) -> DataFrame:
    """Months that an airport's export skips between its first and last one, and whether the feed has them.

    ``decoded`` holds decoded feed messages. Each exported month is followed by the
    months up to the next one, so the calendar is made only where there is a gap.
    """
    exported = _months_with_rows(stats)
    following = F.lead("month").over(Window.partitionBy("airport_code").orderBy("month"))
    gaps = exported.withColumn("next", following).filter("next > month + 1")
    missing = gaps.select("airport_code", F.explode(F.sequence(F.col("month") + 1, F.col("next") - 1)).alias("month"))
    feed = _months_with_rows(decoded.filter(~F.col("corrupt"))).withColumn("in_feed", F.lit(True))
    return missing.join(feed, ["airport_code", "month"], "left").select(
        "airport_code", month_label(F.col("month")).alias("month"), F.coalesce("in_feed", F.lit(False)).alias("in_feed")
    )


# A DuckDB statement over the statistics view; it states what the job above returns.
UNUSUAL_DELAY_MONTHS_SQL = """
WITH r AS (
  SELECT airport_code, statistics_flights_total AS f, statistics_minutes_delayed_total AS m,
         regexp_extract(time_label, '^([0-9]{4})(/[0-9]{1,2}|-[0-9]{2})$', ['y', 'm']) AS t
  FROM airport_monthly_stats
), a AS (
  SELECT airport_code, make_date(t.y::INT, substr(t.m, 2)::INT, 1) AS month, sum(m)::DOUBLE / sum(f) AS average
  FROM r WHERE airport_code IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL AND t.y <> ''
           AND substr(t.m, 2)::INT BETWEEN 1 AND 12
  GROUP BY ALL HAVING sum(f) > 0
), b AS (
  SELECT x.airport_code, x.month, x.average, count(*)::BIGINT AS n, avg(y.average) AS mean, stddev_samp(y.average) AS dev
  FROM a x JOIN a y ON x.airport_code = y.airport_code AND y.month < x.month AND y.month >= x.month - INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT airport_code, strftime(month, '%Y/%m') AS month, average, n, mean, dev
FROM b WHERE n >= 6 AND average - mean > 3 * dev AND average - mean > 1
"""
