"""Factor model of the cycles shared across entities, and each entity's loadings on them.

An entity's log change between consecutive observed rates is modelled as its loadings times the
factor changes over the same span of years. Fitting differences and then cumulating them (Bai and
Ng, 2004) prevents slow local drift from being mistaken for a common cycle. The fit is probabilistic
PCA by EM (Tipping and Bishop, 1999), which shrinks the loadings of short series towards zero. All
changes are used, but long gaps and likely outliers, such as misplaced decimal points, are
downweighted. The number of factors is the smallest with a near-optimal held-out error.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    shiftleft,
    struct,
    when,
)

from ratehouse.models.next_year import OUTLIER_THRESHOLD, log_rate
from ratehouse.operators.panel import SparseBlock, Panel, conjugate_gradients
from ratehouse.operators.versions import with_previous_rate
from ratehouse.schemas import RATE

log = logging.getLogger(__name__)

# Model selection starts with this many factors and doubles the number while all are retained.
INITIAL_FACTORS = 6
# Additional factors are retained only if they explain this share of the held-out variance.
MIN_GAIN = 0.015
TOLERANCE = 0.002

_MIN_NOISE = 1e-10
_SPAN_BITS = 32


@dataclass(frozen=True)
class CommonCycles:
    """The fitted factors, in descending order of variance, and each entity's loadings.

    ``cycles`` has ``factor_no, year, level, explained_share``: a loading of 1 multiplies the first
    year's rate by exp(level), and the share is the factor's fraction of the variance of all
    changes. ``loadings`` has ``factor_no, entity, loading, explained_share, moves_used``, where the
    share is the fraction of that entity's variance explained by all factors together. An entity
    with a single rate has no changes, so its loadings are the prior mean of zero.
    """

    cycles: DataFrame
    loadings: DataFrame


class _Spans:
    """The observed year spans, each a range of steps between adjacent ``years``."""

    def __init__(self, keys: np.ndarray) -> None:
        ends = keys >> _SPAN_BITS
        starts = ends - (keys & (1 << _SPAN_BITS) - 1)
        self.years = np.union1d(starts, ends)
        self._starts, self._ends = np.searchsorted(self.years, [starts, ends])

    def over_steps(self, per_step: np.ndarray) -> np.ndarray:
        """For each span, sum the values of its steps."""
        prefix_sums = np.insert(per_step.cumsum(axis=0), 0, 0, axis=0)
        return prefix_sums[self._ends] - prefix_sums[self._starts]

    def over_spans(self, per_span: np.ndarray) -> np.ndarray:
        """For each step, sum the values of the spans that include it."""
        deltas = np.zeros((len(self.years), *per_span.shape[1:]))
        np.add.at(deltas, self._starts, per_span)
        np.subtract.at(deltas, self._ends, per_span)
        return deltas.cumsum(axis=0)[:-1]


class _Model(NamedTuple):
    """The factor changes per step, and the residual variance of a one-year change."""

    steps: np.ndarray
    noise: float


def fit(current: DataFrame, factors: int | None = None) -> CommonCycles:
    """Fit cycles to all entities. If ``factors`` is omitted, select it using held-out data."""
    panel = Panel.of(_compute_changes(current))
    spans = _Spans(panel.keys)
    initial_model = (
        _random_init(spans, factors) if factors else _choose_factors(panel, spans)
    )
    steps, noise = _fit_until_converged(panel, spans, initial_model, holding_out=False)
    factor_cols = [f"factor_{i}" for i in range(steps.shape[1])]
    sum_squares = np.square(steps).sum(axis=0)
    shares = sum_squares / (sum_squares.sum() + noise * max(len(steps), 1))

    def unpivot_factors(
        wide: DataFrame, key: str, value: str, *cols: Column
    ) -> DataFrame:
        long = wide.select("*", posexplode(array(*factor_cols)))
        return long.select(
            (col("pos") + 1).alias("factor_no"), key, long.col.alias(value), *cols
        )

    years = pa.array(spans.years[1:], pa.int32())
    levels = pa.table({"year": years, **dict(zip(factor_cols, steps.cumsum(axis=0).T))})
    cycle_share = get(lit(shares.tolist()), "pos").alias("explained_share")
    compute_loadings = partial(_loadings_and_fit, spans.over_steps(steps), noise)
    loadings = panel.transform(
        compute_loadings, [*factor_cols, "explained_share", "moves_used"]
    )
    return CommonCycles(
        unpivot_factors(
            current.sparkSession.createDataFrame(levels), "year", "level", cycle_share
        ),
        unpivot_factors(
            loadings,
            "entity",
            "loading",
            col("explained_share"),
            col("moves_used").cast("int"),
        ),
    )


def _compute_changes(current: DataFrame) -> DataFrame:
    """Collect each entity's log changes as ``entries``, keyed by end year and span length."""
    change = log_rate(col(RATE)) - log_rate(col("previous_rate"))
    gap = col("years_apart")
    outlier_penalty = (change**2 / gap / (OUTLIER_THRESHOLD / 3) ** 2) ** 2
    entry = struct(
        (shiftleft(col("year").cast("bigint"), _SPAN_BITS) + gap).alias("key"),
        change.alias("value"),
        (1 / gap / (1 + outlier_penalty)).alias("weight"),
    )
    entries = collect_list(when(gap.isNotNull(), entry))
    return with_previous_rate(current).groupBy("entity").agg(entries.alias("entries"))


def _shown(block: SparseBlock) -> SparseBlock:
    """Return the training split of ``block``, with zero weight on about 10% of the changes.

    The split uses a low-order decimal digit of each value, so it is the same on every pass.
    """
    return block._replace(
        weights=block.weights * (np.floor(np.abs(block.values) * 1e9) % 10 != 1)
    )


def _normal_equations(
    cycle_moves: np.ndarray, block: SparseBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Build the normal equations for regressing each entity's changes on the factor changes."""
    design = cycle_moves[block.columns]
    weighted = design * block.weights[:, None]
    gram = block.row_sums(weighted[:, :, None] * design[:, None, :])
    return gram, block.row_sums(weighted * block.values[:, None])


def _posterior(
    gram: np.ndarray, rhs: np.ndarray, noise: float
) -> tuple[np.ndarray, ...]:
    """Return the posterior mean and covariance of each entity's loadings."""
    inverse = np.linalg.inv(gram + noise * np.eye(rhs.shape[1]))
    return np.einsum("eab,eb->ea", inverse, rhs), noise * inverse


def _residuals(
    cycle_moves: np.ndarray, loadings: np.ndarray, block: SparseBlock
) -> np.ndarray:
    return block.values - (loadings[block.rows] * cycle_moves[block.columns]).sum(
        axis=1
    )


def _expectations(
    cycle_moves: np.ndarray, noise: float, holding_out: bool, block: SparseBlock
) -> list[np.ndarray]:
    """E-step: compute a block's sufficient statistics for each span's regression on loadings."""
    block = _shown(block) if holding_out else block
    loadings, covariance = _posterior(*_normal_equations(cycle_moves, block), noise)
    second_moments = covariance + loadings[:, :, None] * loadings[:, None, :]
    weights, values = block.weights, block.values
    return [
        block.column_sums(second_moments[block.rows] * weights[:, None, None]),
        block.column_sums(loadings[block.rows] * (weights * values)[:, None]),
        second_moments.sum(axis=0),
        np.array([weights @ values**2, np.count_nonzero(weights), len(second_moments)]),
    ]


def _loadings_and_fit(
    cycle_moves: np.ndarray, noise: float, block: SparseBlock
) -> np.ndarray:
    loadings, _ = _posterior(*_normal_equations(cycle_moves, block), noise)
    tss = block.row_sums(block.weights * block.values**2)
    rss = block.row_sums(block.weights * _residuals(cycle_moves, loadings, block) ** 2)
    num_changes = block.row_sums(np.ones(len(block.rows)))
    return np.column_stack(
        [loadings, (tss - rss) / np.maximum(tss, _MIN_NOISE), num_changes]
    )


def _random_init(spans: _Spans, factors: int) -> _Model:
    return _Model(
        np.random.default_rng(0).normal(0, 0.05, (len(spans.years[1:]), factors)), 1e-3
    )


def _choose_factors(panel: Panel, spans: _Spans) -> _Model:
    """Fit a model, selecting the number of factors by the error on held-out changes."""
    max_factors = INITIAL_FACTORS
    while True:
        steps, noise = _fit_until_converged(
            panel, spans, _random_init(spans, max_factors), holding_out=True
        )
        [errors] = panel.sum(partial(_held_out_errors, spans.over_steps(steps), noise))
        explained = (errors[0] - errors) / max(errors[0], _MIN_NOISE)
        factors = max(int(np.argmax(explained >= explained.max() - MIN_GAIN)), 1)
        if factors < max_factors:
            log.info(
                "%d cycles explain %.3f of the held-out moves",
                factors,
                explained[factors],
            )
            return _Model(steps[:, :factors], noise)
        max_factors *= 2


def _held_out_errors(
    cycle_moves: np.ndarray, noise: float, block: SparseBlock
) -> list[np.ndarray]:
    """Return the squared error on held-out changes using the first 0, 1, 2, ... factors."""
    train_block = _shown(block)
    held_out_weights = block.weights - train_block.weights
    gram, rhs = _normal_equations(cycle_moves, train_block)

    def squared_error(k: int) -> float:
        loadings, _ = _posterior(gram[:, :k, :k], rhs[:, :k], noise)
        return held_out_weights @ _residuals(cycle_moves[:, :k], loadings, block) ** 2

    return [np.array([squared_error(k) for k in range(cycle_moves.shape[1] + 1)])]


def _fit_until_converged(
    panel: Panel, spans: _Spans, model: _Model, holding_out: bool
) -> _Model:
    """Run EM until the noise converges, then orthogonalize the factors, largest variance first."""
    while True:
        e_step = partial(
            _expectations, spans.over_steps(model.steps), model.noise, holding_out
        )
        previous = model
        model = _maximise(spans, model.steps, *panel.sum(e_step))
        if abs(previous.noise - model.noise) <= TOLERANCE * previous.noise:
            break
    steps = model.steps @ np.linalg.eigh(model.steps.T @ model.steps)[1][:, ::-1]
    # Signs are arbitrary. Crises are sharp rises, so make each factor's largest change positive.
    keep_sign = steps.max(axis=0, initial=0) >= -steps.min(axis=0, initial=0)
    return _Model(steps * np.where(keep_sign, 1, -1), model.noise)


def _maximise(
    spans: _Spans,
    steps: np.ndarray,
    second_moments: np.ndarray,
    cross_moments: np.ndarray,
    scatter: np.ndarray,
    totals: np.ndarray,
) -> _Model:
    """M-step: update the factor steps and noise variance from the ``_expectations`` statistics."""
    sum_squares, num_changes, num_entities = totals
    ridge = 1e-9 * max(num_changes, 1) * np.eye(steps.shape[1])

    def matvec(x: np.ndarray) -> np.ndarray:
        per_span = np.einsum("sab,sb->sa", second_moments, spans.over_steps(x))
        return spans.over_spans(per_span) + x @ ridge

    inverse = np.linalg.inv(spans.over_spans(second_moments) + ridge)
    rhs = spans.over_spans(cross_moments)
    steps = conjugate_gradients(
        matvec, rhs, steps, partial(np.einsum, "sab,sb->sa", inverse)
    )
    noise = max((sum_squares - np.vdot(steps, rhs)) / max(num_changes, 1), _MIN_NOISE)
    # Absorbing the loading covariance into the steps saves most iterations (Liu et al., 1998).
    return _Model(
        steps @ np.linalg.cholesky(scatter / num_entities) if num_entities else steps,
        noise,
    )
