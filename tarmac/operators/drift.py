"""How far each year's model inputs have moved from all earlier years.

A model trained on earlier years should be trained anew when its inputs drift.
Ratios are compared by their whole distributions (the two-sample
Kolmogorov-Smirnov distance), categories by the share of values never seen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.months import month_number
from tarmac.operators.ranking import running_totals

RATIOS = ["avg_delay_per_flight", "cancellation_ratio", "nas_delay_ratio", "carrier_delay_ratio"]
CATEGORIES = ["origin_airport", "carrier_flight_id"]


def _counts(rows: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value, year, n): rows per distinct value and year."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])
    return rows.select("year", F.inline(pairs)).groupBy("feature", "value", "year").agg(F.count(F.lit(1)).alias("n"))


def model_input_drift(clean: DataFrame, label_col: str = "time_label") -> DataFrame:
    """(feature, year, year_rows, drift) for every year with rows but the first.

    ``clean`` holds complete feature rows and their month in ``label_col``; rows
    without a readable month are left out. For ratios, ``drift`` is the greatest
    difference, over all values x, between the share of the year's rows up to x
    and that of all earlier rows. For categories it is the share of the year's rows
    whose value is new. Values are counted first, so that repeated ones travel
    once. The years, at most one per four-digit number, pass through the driver.
    """
    rows = clean.withColumn("year", F.floor(month_number(F.col(label_col)) / 12).cast("int")).filter("year IS NOT NULL")
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    own = F.col("compared") == F.col("year")
    compared = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y >= F.col("year"))
    levels = (
        _counts(rows, RATIOS)
        .withColumn("compared", F.explode(compared))
        .groupBy("feature", "compared", "value")
        .agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("past"))
    )
    totals = running_totals(levels, ["feature", "compared"], [F.col("value")], ["own", "past"]).filter("past_total > 0")
    apart = F.abs(F.col("own_through") / F.col("own_total") - F.col("past_through") / F.col("past_total"))
    ratios = totals.groupBy("feature", F.col("compared").alias("year")).agg(
        F.first("own_total").alias("year_rows"), F.max(apart).alias("drift")
    )
    # a value's rows are new in its first year only
    values = _counts(rows, CATEGORIES).groupBy("feature", "value").agg(
        F.min("year").alias("first"), F.collect_list(F.struct("year", "n")).alias("by_year")
    )
    fresh = F.sum(F.when(F.col("year") == F.col("first"), F.col("n")).otherwise(0))
    categories = (
        values.select("feature", "first", F.inline("by_year"))
        .groupBy("feature", "year")
        .agg(F.sum("n").alias("year_rows"), (fresh / F.sum("n")).alias("drift"))
        .filter(F.col("year") > F.lit(years[0] if years else None))
    )
    return ratios.unionByName(categories)
