"""Find text spans by pattern, format them, and redact them.

Offsets are 0-based code point positions, and the end is exclusive.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    make_valid_utf8,
    transform,
)

SPAN_FIELDS = "kind: string, start: int, end: int"
ARROW_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]


class Span(NamedTuple):
    """A range of text, labelled with the kind of content it contains."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """A detection rule: leftmost, non-overlapping matches of ``pattern`` that pass ``accepts``.

    ``hint`` is an RE2 prefilter that must match every text with a match. It runs over whole batches
    at native speed, so most texts skip the full search.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[regex.Match], bool] = bool


def find_spans(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield ``(index, text, spans)`` per matching text, with spans in start, then rule order."""
    patterns = [regex.compile(rule.pattern) for rule in rules]
    hint_matches = np.array(
        [pc.match_substring_regex(texts, rule.hint) for rule in rules], bool
    ).T
    for row in np.flatnonzero(hint_matches.any(axis=1)).tolist():
        text = texts[row].as_py()
        spans = [
            Span(rule.kind, *match.span())
            for rule, pattern, is_candidate in zip(rules, patterns, hint_matches[row])
            if is_candidate
            for match in pattern.finditer(text)
            if rule.accepts(match)
        ]
        if spans:
            yield row, text, sorted(spans, key=lambda span: span.start)


class Coverage:
    """An index for containment and overlap queries. Input spans must be sorted by start."""

    def __init__(self, spans: Sequence[Span]) -> None:
        self._starts = [span.start for span in spans]
        self._reach = list(accumulate((span.end for span in spans), max, initial=0))

    def contains(self, span: Span) -> bool:
        """Return whether ``span`` is fully contained in one of the indexed spans."""
        return self._reach[bisect_right(self._starts, span.start)] >= span.end

    def touches(self, span: Span) -> bool:
        """Return whether ``span`` overlaps an indexed span by at least one character."""
        return self._reach[bisect_right(self._starts, span.end - 1)] > span.start


def redact_text(text: str, spans: Iterable[Span], replacement: str) -> str:
    """Replace each run of overlapping spans with ``replacement``. Spans must be sorted by start."""
    segments, position = [], 0
    for span in spans:
        if span.start >= position:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return replacement.join([*segments, text[position:]])


def redact_column(
    text: Column | str, spans: Column | str, replacement: str = "[REDACTED]"
) -> Column:
    """Apply ``redact_text`` to a column. Null text stays null, and null spans redact nothing."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                row_text
                and redact_text(
                    row_text, (Span(**span) for span in row_spans or ()), replacement
                )
                for row_text, row_spans in rows
            ],
            pa.string(),
        )

    return redact(make_valid_utf8(text), spans)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
