"""Report months as numbers, so that calendar arithmetic is plain addition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``2010/03``, ``2010-03`` and ``2010/3`` name the same month.
_LABEL = r"\A([0-9]{4})(?:/([0-9]{1,2})|-([0-9]{2}))\z"


def month_number(label: Column) -> Column:
    """Months since year 0 of a label written YYYY/MM, YYYY-MM or YYYY/M; null for any other text."""
    year = F.regexp_extract(label, _LABEL, 1).try_cast("int")
    month = F.concat(F.regexp_extract(label, _LABEL, 2), F.regexp_extract(label, _LABEL, 3)).try_cast("int")
    return F.when(month.between(1, 12), year * 12 + month - 1)


def month_label(number: Column) -> Column:
    """The label YYYY/MM of a month number."""
    year, month = F.floor(number / 12).cast("string"), (number % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("/"), F.lpad(month, 2, "0"))
