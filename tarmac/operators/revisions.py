"""Past versions of an airport-month's figures, rebuilt from the live topic.

Reports and training data of an earlier day can be repeated with the version that
was current then. Each message is compared with the one before it. Windows run
over one day of an airport-month, and the days are linked by their last and first
rows, so an airport-month that gets most messages is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.feed import SNAPSHOT_KEY

FIGURES = [
    "statistics_flights_total",
    "statistics_flights_cancelled",
    "statistics_minutes_delayed_total",
    "statistics_minutes_delayed_carrier",
    "statistics_minutes_delayed_national_aviation_system",
]

_DAY = 86_400_000_000  # microseconds


def _with_neighbour(rows: DataFrame, value: str, name: str, later: bool) -> DataFrame:
    """``rows`` with ``value`` of the next (``later``) or previous row of the same airport-month as ``name``."""
    pick, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    within = Window.partitionBy(*SNAPSHOT_KEY, "day").orderBy("at")
    days = rows.groupBy(*SNAPSHOT_KEY, "day").agg(edge(value, "at").alias("edge"))
    beside = days.withColumn("beside", pick("edge").over(Window.partitionBy(*SNAPSHOT_KEY).orderBy("day"))).drop("edge")
    joined = rows.join(beside, [*SNAPSHOT_KEY, "day"])
    return joined.withColumn(name, F.coalesce(pick(value).over(within), "beside")).drop("beside")


def revision_history(decoded: DataFrame) -> DataFrame:
    """Every version of each airport-month's figures, from ``valid_from`` up to ``valid_to`` (null: still current).

    Messages count in the order of their timestamps, wherever they lie in the
    topic; of several with one timestamp the last in the topic counts. A version
    starts when any figure differs from the message before, so a return to earlier
    figures is a new one. Corrupt messages and those without timestamp, code or
    label are left out.
    """
    usable = decoded.filter(~F.col("corrupt")).dropna(subset=["timestamp", *SNAPSHOT_KEY])
    last = F.max(F.struct("partition", "offset", F.struct(*FIGURES).alias("figures")))
    rows = (
        usable.groupBy(*SNAPSHOT_KEY, "timestamp")
        .agg(last["figures"].alias("figures"))
        .withColumn("at", F.unix_micros("timestamp"))
        .withColumn("day", F.floor(F.col("at") / _DAY))
    )
    compared = _with_neighbour(rows, "figures", "previous", later=False)
    opened = compared.filter(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("figures"))).drop("previous")
    spans = _with_neighbour(opened, "timestamp", "valid_to", later=True)
    return spans.select(*SNAPSHOT_KEY, F.col("timestamp").alias("valid_from"), "valid_to", "figures.*")
