"""Reference DuckDB SQL that the tests use to verify query results.

Each statement is stored in the ``sql`` folder next to its query's code. Two macros keep the SQL
readable: ``{{name}}`` expands to the statement in ``name.sql``, and ``{{a | b | 2}}`` expands to
``a / b`` rounded half away from zero to two decimal places, avoiding DuckDB's floating-point
division.
"""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

_MACRO_PATTERN = re.compile(r"\{\{(.+?)\}\}", re.DOTALL)


def get_equivalent_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = next(Path(__file__).parent.glob(f"*/sql/{query_name}.sql"), None)
    if path is None:
        return None
    return _MACRO_PATTERN.sub(_expand_macro, path.read_text(encoding="utf-8"))


def _expand_macro(shorthand: re.Match[str]) -> str:
    if "|" not in shorthand[1]:
        return "(" + get_equivalent_sql(shorthand[1]) + ")"
    dividend, divisor, scale = shorthand[1].split("|")
    scaled_dividend = f"(({dividend})::DECIMAL(30,6) * 1000000)::HUGEINT"
    scaled_divisor = f"(nullif({divisor}, 0)::HUGEINT * {10 ** (6 - int(scale))})"
    quotient = f"sign({scaled_dividend}) * ((2 * abs({scaled_dividend}) + {scaled_divisor}) // (2 * {scaled_divisor}))"
    return f"(({quotient})::DECIMAL(18,0) * {Decimal(1).scaleb(-int(scale))})"
