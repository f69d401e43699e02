"""Pack a rate and its load date into a single integer that sorts by date.

Selecting the latest delivery then becomes a plain ``max`` with an 8-byte aggregation buffer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratehouse.schemas import RATE, RATE_TYPE

# Exclusive bound on the magnitude of a rate scaled by 10^6. Offset by it, the rate fits in 35 bits.
_BOUND = 10**10
_RATE_BITS = 35


def pack_date_and_rate() -> Column:
    """Pack a fact row's load date and rate into one bigint, or return null if the rate is null."""
    scaled_rate = f"bigint(rint(double({RATE}) * 1e6))"
    return expr(
        f"bigint(unix_date(load_date)) * {2**_RATE_BITS} + {scaled_rate} + {_BOUND}"
    )


def unpack_date_and_rate(col_name: str) -> dict[str, Column]:
    """Unpack a ``pack_date_and_rate`` column into the rate and load date, keyed by column name."""
    scaled_rate = (
        f"CAST(({col_name} & {2**_RATE_BITS - 1}) - {_BOUND} AS DECIMAL(10,0))"
    )
    return {
        RATE: expr(f"CAST({scaled_rate} * 0.000001 AS {RATE_TYPE})"),
        "load_date": expr(
            f"date_from_unix_date(int(shiftright({col_name}, {_RATE_BITS})))"
        ),
    }
