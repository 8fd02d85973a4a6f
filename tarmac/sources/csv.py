"""The airport statistics CSV export.

The export has one header row of dotted headers (``Airport.Code``,
``Statistics.Flights.On Time``); fields holding a comma, quote or line break
are quoted with ``"`` and an inner quote is doubled; an empty unquoted field
is NULL. The schema is declared, never inferred: only the header line is read
to learn the column order, each header is mapped to its canonical name, and
two headers with the same canonical name fail the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import HEADER_OF, canonical_names, declared_type

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

# On read, an unquoted empty field is already NULL and a quoted empty field
# ("") is the empty string; a NUL-character null marker keeps the two apart.
_READ_OPTIONS = dict(_CSV_OPTIONS, nullValue="\u0000", emptyValue="")


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether the files at ``path`` can only be parsed whole, because a field may hold a line break.

    A field that goes on in the next line leaves its line with an odd number of
    quotes, as inner quotes are doubled. So the lines can be looked at one by
    one, in many tasks. A carriage return inside a line and a line of white
    space only are read differently line by line, and count too.
    """
    line = F.regexp_replace("value", r"\r\z", "")
    open_quote = F.regexp_count(line, F.lit('"')) % 2 == 1
    blank = line.rlike(r"^\s+$")
    return not spark.read.text(path, lineSep="\n").filter(open_quote | line.contains("\r") | blank).isEmpty()


def read_stats_csv(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Typed statistics with canonical column names from a CSV export.

    Large files are read in several tasks, unless a field may hold a line break;
    then each file is read in one. ``has_quoted_line_breaks`` finds out in a
    first pass over the lines. ``multi_line`` saves that pass where the answer is
    known. All files of a folder must have their columns in one order; a file
    that differs fails the read, where its values would otherwise change places.
    """
    headers = spark.read.options(**_READ_OPTIONS).csv(path).columns
    names = canonical_names(headers)
    if multi_line is None:
        multi_line = has_quoted_line_breaks(spark, path)
    schema = T.StructType(
        [T.StructField(h, declared_type(n), True) for h, n in zip(headers, names)]
    )
    options = dict(_READ_OPTIONS, multiLine=str(multi_line).lower(), enforceSchema="false")
    return spark.read.options(**options).schema(schema).csv(path).toDF(*names)


class NoReadableLocation(FileNotFoundError):
    """None of the candidate locations exists."""


def read_stats_with_fallback(
    spark: SparkSession, locations: Sequence[str], multi_line: bool | None = None
) -> DataFrame:
    """:func:`read_stats_csv` over the first location that exists.

    Only a missing location moves on to the next; any other error is raised
    at once. When none exists, the error names every location tried.
    """
    tried = []
    for loc in locations:
        try:
            return read_stats_csv(spark, loc, multi_line=multi_line)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            tried.append(loc)
    raise NoReadableLocation("no statistics CSV at any of: " + ", ".join(tried))


def write_stats_csv(stats: DataFrame, path: str) -> None:
    """Write canonical statistics as a CSV export with the export headers."""
    renamed = stats.toDF(*[HEADER_OF.get(c, c) for c in stats.columns])
    (
        renamed.write.options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .mode("error")
        .csv(path)
    )
