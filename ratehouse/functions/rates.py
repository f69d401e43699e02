"""Column expressions for casting rates and classifying them by band and trend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from ratehouse.schemas import RATE_TYPE

# The five rate bands in ascending order, and the thresholds between them in percent.
# Each threshold is the inclusive lower bound of the next band.
BANDS = ("Very Low", "Low", "Moderate", "High", "Very High")
BAND_LIMITS = (4, 8, 12, 20)

# Trend labels: the rate decreased, increased, is unchanged, or has no previous value.
IMPROVING = "Improving"
WORSENING = "Worsening"
STABLE = "Stable"
NO_PREVIOUS = "No previous data"


def stored_rate(rate: Column) -> Column:
    """Cast a source double to a scale-6 decimal. NaN, infinite and out-of-range values become null."""
    return rate.try_cast(RATE_TYPE)


def descending_rate_key(rate: Column) -> Column:
    """Return a sort key that orders rates from highest to lowest when sorted ascending.

    Parquet does not enforce decimal precision, so an unvalidated table can hold rates that exceed
    the declared precision. Negating those without widening the type first would fail.
    """
    return -rate.cast("decimal(18,6)")


def band_index(rate: Column) -> Column:
    """Return a rate's index in ``BANDS``, which is the number of thresholds it meets or exceeds."""
    return sum((rate >= threshold).cast("int") for threshold in BAND_LIMITS)


def band_name(index: Column) -> Column:
    """Return the band name at ``index`` in ``BANDS``."""
    return get(lit(list(BANDS)), index)


def band(rate: Column) -> Column:
    """Return the band name for a rate, or null if the rate is null."""
    return band_name(band_index(rate))


def trend(change: Column) -> Column:
    """Return the trend label for a rate change. A null change means there is no previous rate."""
    return (
        when(change.isNull(), NO_PREVIOUS)
        .when(change < 0, IMPROVING)
        .when(change > 0, WORSENING)
        .otherwise(STABLE)
    )
