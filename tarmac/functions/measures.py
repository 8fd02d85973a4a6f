"""Delay measures derived from one statistics row.

Two division rules apply and must not be merged:

* per-flight ratios divide by the flight total, reading a missing total as 1,
  and give NULL when the total is 0;
* shares of delay divide by the delay minutes when they are positive and by 1
  otherwise (also when they are missing), so a month without delay returns
  the numerator itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAY_THRESHOLD_MINUTES = 15.0


def _flights_divisor(flights: Column) -> Column:
    return F.coalesce(flights, F.lit(1))


def _minutes_divisor(minutes: Column) -> Column:
    return F.when(minutes > 0, minutes).otherwise(F.lit(1))


def avg_delay_per_flight(minutes: Column, flights: Column) -> Column:
    """Delay minutes per flight; NULL for a month with zero flights."""
    return F.try_divide(minutes.cast("double"), _flights_divisor(flights))


def cancellation_ratio(cancelled: Column, flights: Column) -> Column:
    """Cancelled flights per flight, not capped at 1; NULL for zero flights."""
    return F.try_divide(cancelled.cast("double"), _flights_divisor(flights))


def nas_delay_ratio(nas_minutes: Column, minutes: Column) -> Column:
    """Share of delay minutes due to the National Aviation System."""
    return nas_minutes.cast("double") / _minutes_divisor(minutes)


def carrier_delay_ratio(carrier_minutes: Column, minutes: Column) -> Column:
    """Share of delay minutes due to the carriers."""
    return carrier_minutes.cast("double") / _minutes_divisor(minutes)


def delay_label(avg_delay: Column, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1 when the average delay is strictly above ``threshold``, else 0 (also for NULL)."""
    return F.when(avg_delay > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
