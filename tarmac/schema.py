"""Column names, declared types and field lists shared by every job."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Column headers of the airport statistics export, in export order.
EXPORT_HEADERS = [
    "Airport.Code",
    "Airport.Name",
    "Time.Label",
    "Time.Month",
    "Time.Year",
    "Statistics.# of Delays.Carrier",
    "Statistics.# of Delays.Late Aircraft",
    "Statistics.# of Delays.National Aviation System",
    "Statistics.# of Delays.Security",
    "Statistics.# of Delays.Weather",
    "Statistics.Carriers.Names",
    "Statistics.Carriers.Total",
    "Statistics.Flights.Cancelled",
    "Statistics.Flights.Delayed",
    "Statistics.Flights.Diverted",
    "Statistics.Flights.On Time",
    "Statistics.Flights.Total",
    "Statistics.Minutes Delayed.Carrier",
    "Statistics.Minutes Delayed.Late Aircraft",
    "Statistics.Minutes Delayed.National Aviation System",
    "Statistics.Minutes Delayed.Security",
    "Statistics.Minutes Delayed.Total",
    "Statistics.Minutes Delayed.Weather",
]

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def canonical_name(name: str) -> str:
    """Lower-case a header and turn each run of non-alphanumerics into one ``_``.

    Leading and trailing underscores are dropped, so ``Airport.Code``,
    ``Airport_Code`` and ``airport_code`` all become ``airport_code``.
    """
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


def canonical_names(names: list[str]) -> list[str]:
    """Canonical names for ``names``; raises when two of them collide."""
    out = [canonical_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, canon in zip(names, out):
        if canon in seen:
            raise ValueError(
                f"columns {seen[canon]!r} and {original!r} both map to {canon!r}"
            )
        seen[canon] = original
    return out


def declared_type(canonical: str) -> T.DataType:
    """Declared type of a statistics column, given its canonical name."""
    if canonical in ("time_month", "time_year"):
        return T.IntegerType()
    if canonical.startswith("statistics_") and canonical != "statistics_carriers_names":
        return T.LongType()
    return T.StringType()


STATS_COLUMNS = [canonical_name(h) for h in EXPORT_HEADERS]

STATS_SCHEMA = T.StructType(
    [T.StructField(c, declared_type(c), True) for c in STATS_COLUMNS]
)

HEADER_OF = dict(zip(STATS_COLUMNS, EXPORT_HEADERS))

# The ten statistics fields the delay analysis reads, with their types.
ANALYSIS_FIELDS = [
    ("airport_code", "string"),
    ("airport_name", "string"),
    ("time_label", "string"),
    ("time_month", "int"),
    ("statistics_flights_total", "bigint"),
    ("statistics_flights_cancelled", "bigint"),
    ("statistics_minutes_delayed_total", "bigint"),
    ("statistics_minutes_delayed_carrier", "bigint"),
    ("statistics_minutes_delayed_national_aviation_system", "bigint"),
    ("statistics_carriers_names", "string"),
]
ANALYSIS_COLUMNS = [name for name, _ in ANALYSIS_FIELDS]

# The six fields the original stream schema kept, as the document store names them.
STREAM_FIELDS = [
    ("Airport_Code", "string"),
    ("Airport_Name", "string"),
    ("Time_Label", "string"),
    ("Statistics_Flights_Total", "int"),
    ("Statistics_Minutes_Delayed_Total", "int"),
    ("Statistics_Carriers_Names", "string"),
]
STREAM_COLUMNS = [name for name, _ in STREAM_FIELDS]

# Columns of a message as a Kafka source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

DEFAULT_TOPIC = "flight_live_data"

# Feature table produced from each statistics row.
FEATURE_COLUMNS = [
    "origin_airport",
    "time_label",
    "carrier_flight_id",
    "is_delayed",
    "delay_minutes_target",
    "avg_delay_per_flight",
    "cancellation_ratio",
    "nas_delay_ratio",
    "carrier_delay_ratio",
    "month_feature",
]

# The nine columns a feature row needs to be usable by the models.
MODEL_COLUMNS = [c for c in FEATURE_COLUMNS if c != "time_label"]

CATEGORY_COLUMNS = ["origin_airport", "carrier_flight_id"]
INDEX_COLUMNS = ["origin_index", "carrier_index"]

# Model inputs in vector order.
VECTOR_SLOTS = [
    "origin_index",
    "carrier_index",
    "avg_delay_per_flight",
    "cancellation_ratio",
    "nas_delay_ratio",
    "carrier_delay_ratio",
    "month_feature",
]

CLASSIFIERS = ("logistic_regression", "random_forest")
REGRESSORS = ("decision_tree_regression",)
