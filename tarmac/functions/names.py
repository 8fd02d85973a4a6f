"""Canonical names as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_key(name: Column) -> Column:
    """A JSON key in lower case, each run of other characters than letters and digits as one ``_``.

    Unlike in column names, a leading or trailing ``_`` stays: such a key is
    another key.
    """
    return F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_")
