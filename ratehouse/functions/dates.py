"""Date and timestamp helpers. Timestamps are naive UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

INVALID_DATE_LABEL = "invalid"

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. A naive ``value`` is assumed to be UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def format_timestamp(value: datetime) -> str:
    """Format a naive datetime the way Spark does in output and partition names."""
    return f"{value:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").removesuffix(".")


def date_array(dates: Iterable[date]) -> Column:
    """Build a possibly empty array literal of ``dates`` in ascending order."""
    return lit(sorted(dates)).cast("array<date>")


def strict_date(text: Column) -> Column:
    """Parse ``text`` strictly as YYYY-MM-DD, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def date_label(text: Column) -> Column:
    """Return ``text`` if it is a valid date, else ``INVALID_DATE_LABEL``, to bound cardinality."""
    return when(strict_date(text).isNotNull(), text).otherwise(INVALID_DATE_LABEL)
