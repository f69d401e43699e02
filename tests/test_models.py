"""Test the models against reference solutions, synthetic data and held-out years."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratehouse.models import common_cycles, next_year, paths, year_effects
from ratehouse.operators.versions import get_current_rates, latest_year_subquery
from ratehouse.schemas import RATE
from ratehouse.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.made_up import fact, make_df

PREDICTORS = [next_year.forecast_rates, next_year.worsening_risk]


def get_current_rates_and_latest_year(facts_df):
    return get_current_rates(facts_df), latest_year_subquery(facts_df)


def make_single_entity_df(spark, series):
    return make_df(
        spark,
        "ods_rates",
        [fact(1, "A", year, rate) for year, rate in enumerate(series)],
    )


def make_constant_rate_paths(spark, levels):
    rows = [
        fact(1, f"E{i}", year, rate)
        for i, rate in enumerate(levels)
        for year in range(11)
    ]
    return paths.decade_paths(
        *get_current_rates_and_latest_year(make_df(spark, "ods_rates", rows))
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_year_effects_match_dense_least_squares_fit(spark, request, tables):
    current_df = get_current_rates(
        read_table(spark, request.getfixturevalue(tables), "ods_rates")
    )
    model = year_effects.fit(current_df)
    years_pdf = model.years.toPandas().set_index("year").sort_index()
    offsets = model.offsets.toPandas().set_index("entity")["offset"]

    rates_pdf = current_df.toPandas().astype({RATE: float})
    design = pd.get_dummies(rates_pdf[["entity", "year"]].astype(str)).to_numpy(float)
    fitted = design @ np.linalg.lstsq(design, rates_pdf[RATE], rcond=None)[0]
    assert np.allclose(
        rates_pdf["year"].map(years_pdf["year_level"])
        + rates_pdf["entity"].map(offsets),
        fitted,
    )
    squared_residuals = ((rates_pdf[RATE] - fitted) ** 2).groupby(rates_pdf["year"])
    assert np.allclose(years_pdf["local_rms"], np.sqrt(squared_residuals.mean()))
    assert np.allclose(years_pdf["avg_rate"], rates_pdf.groupby("year")[RATE].mean())
    assert years_pdf["entity_count"].tolist() == squared_residuals.size().tolist()
    assert offsets.mean() == pytest.approx(0, abs=1e-9)


def test_offsets_average_zero_in_each_connected_group(spark):
    rates = [
        ("A", 1, 2),
        ("A", 2, 3),
        ("B", 2, 13),
        ("B", 3, 14),
        ("C", 9, 5),
        ("D", 9, 7),
    ]
    model = year_effects.fit(
        get_current_rates(make_df(spark, "ods_rates", [fact(1, *r) for r in rates]))
    )
    assert dict(collect_sorted_rows(model.offsets)) == pytest.approx(
        {"A": -5, "B": 5, "C": -1, "D": 1}
    )
    levels = dict(collect_sorted_rows(model.years, "year", "year_level"))
    assert levels == pytest.approx({1: 7, 2: 8, 3: 9, 9: 6})


def test_year_effects_match_direct_solve_for_long_year_chain(spark):
    rates = np.random.default_rng(3).integers(0, 20, (2_400, 3))
    rows = [
        fact(1, f"E{e}", e + step, rates[e, step])
        for e in range(2_400)
        for step in range(3)
    ]
    model = year_effects.fit(get_current_rates(make_df(spark, "ods_rates", rows)))
    levels = np.array(
        [level for _, level in collect_sorted_rows(model.years, "year", "year_level")]
    )

    matrix = np.zeros((2_402, 2_402))
    rhs = np.zeros(2_402)
    for start, entity_rates in enumerate(rates):
        matrix[start : start + 3, start : start + 3] += np.eye(3) - 1 / 3
        rhs[start : start + 3] += entity_rates - entity_rates.mean()
    matrix[0], rhs[0] = np.convolve(np.ones(2_400), np.ones(3)), rates.sum()
    assert levels == pytest.approx(np.linalg.solve(matrix, rhs), abs=1e-4)


def test_year_effects_are_unchanged_above_in_memory_limits(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(year_effects, "PATTERN_ENTRIES_IN_MEMORY", 0)
    test_offsets_average_zero_in_each_connected_group(spark)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_clustering_has_low_inertia_and_assigns_nearest_centroid(
    spark, request, tables
):
    facts_df = read_table(spark, request.getfixturevalue(tables), "ods_rates")
    paths_df = paths.decade_paths(*get_current_rates_and_latest_year(facts_df))
    model = paths.cluster(paths_df)
    members_pdf = model.members.join(paths_df, "entity", "full").toPandas()
    points = np.array(members_pdf["rates"].tolist(), float)
    labels = members_pdf["cluster_no"].to_numpy()

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        members_pdf["distance"], distances[np.arange(len(points)), labels]
    )
    assert np.allclose(members_pdf["avg_rate"], points.mean(axis=1))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (members_pdf["distance"] ** 2).sum() <= 0.25 * np.square(
        points - points.mean(axis=0)
    ).sum()
    centroid_rows = sorted(model.means.collect())
    assert np.allclose([row.mean_path for row in centroid_rows], centroids)
    assert [row.entity_count for row in centroid_rows] == np.bincount(labels).tolist()


@pytest.mark.parametrize(
    "levels, clusters",
    [([3, 3, 9], 2), ([1] * 40 + ["1.000001", "1.000002", 2, 3, 9000], 5)],
)
def test_no_empty_clusters_with_few_distinct_paths(spark, levels, clusters):
    members = collect_sorted_rows(
        paths.cluster(make_constant_rate_paths(spark, levels)).members,
        "avg_rate",
        "cluster_no",
    )
    assert {label for _, label in members} == set(range(clusters))
    assert len(set(members)) == len(set(levels))


def test_clustering_recovers_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(
        paths, "_starting_centres", lambda *_: [[0.0] * 11, [-50.0] * 11]
    )
    levels = [base + step for base in (0, 20, 40, 60, 80) for step in (0, 1)]
    members_df = paths.cluster(make_constant_rate_paths(spark, levels)).members
    assert collect_sorted_rows(members_df.groupBy("cluster_no").count()) == [
        (label, 2) for label in range(5)
    ]


def test_forecast_outperforms_naive_baseline(spark, medium_tables):
    facts_df = read_table(spark, medium_tables, "ods_rates")
    forecast = next_year.forecast_rates(*get_current_rates_and_latest_year(facts_df))
    holdout_pdf = forecast.rows.toPandas().set_index("entity").astype(float).dropna()
    mae = (
        holdout_pdf[["predicted_rate", "last_rate"]]
        .sub(holdout_pdf["actual_rate"], axis=0)
        .abs()
        .mean()
    )
    assert len(holdout_pdf) >= 500
    assert mae["predicted_rate"] < mae["last_rate"]
    assert list(forecast.scores.values()) == pytest.approx(mae.tolist())


def test_risk_score_ranks_worsened_entities_higher(spark, medium_tables):
    facts_df = read_table(spark, medium_tables, "ods_rates")
    risk = next_year.worsening_risk(*get_current_rates_and_latest_year(facts_df))
    rows = risk.rows.collect()
    pos_scores, neg_scores = (
        np.array([r.risk for r in rows if r.worsened is label])
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.58
    assert risk.scores["area_under_roc"] == pytest.approx(auc)


@pytest.mark.parametrize("predict", PREDICTORS)
def test_held_out_rates_do_not_leak_into_predictions(spark, odd_tables, predict):
    facts_df = read_table(spark, odd_tables, "ods_rates")
    rate = col(RATE)
    perturbed_df = facts_df.withColumn(
        RATE, when(col("year") == 2024, -rate).otherwise(rate)
    )

    def collect_predictions(df):
        return {
            row.entity: row[-1]
            for row in predict(*get_current_rates_and_latest_year(df)).rows.collect()
        }

    original = collect_predictions(facts_df)
    assert original == collect_predictions(perturbed_df.repartition(5))
    assert len(original) == get_current_rates(facts_df).where("year = 2023").count()
    upper_bound = 100 if predict is next_year.forecast_rates else 1
    assert all(0 <= value <= upper_bound for value in original.values())


@pytest.mark.parametrize("predict", PREDICTORS)
@pytest.mark.parametrize(
    "series", [[5, 6], [5, 5, 5, 5], [1, 2, 3], [-4, 9999, 0, 500, 1]]
)
def test_predictors_handle_short_constant_and_extreme_series(spark, predict, series):
    facts_df = make_single_entity_df(spark, series)
    [row] = predict(*get_current_rates_and_latest_year(facts_df)).rows.collect()
    assert row.last_rate == series[-2]
    assert 0 <= row[-1] <= (100 if predict is next_year.forecast_rates else 1)


def test_forecast_is_robust_to_misplaced_decimal_point(spark):
    series = [5, "5.1", 5, "5.1", 50, 5]
    facts_df = make_single_entity_df(spark, series)
    [row] = next_year.forecast_rates(
        *get_current_rates_and_latest_year(facts_df)
    ).rows.collect()
    assert row.predicted_rate == pytest.approx(5, abs=0.5)


@pytest.mark.parametrize("factors", [2, None])
def test_cycles_reconstruct_missing_log_changes(spark, factors):
    rng = np.random.default_rng(11)
    factor_changes = rng.normal(size=(2, 24)) * [[0.08], [0.04]]
    true_loadings = np.column_stack(
        [rng.uniform(0.5, 1.5, 300), rng.choice([-1, 1], 300)]
    )
    log_changes = true_loadings @ factor_changes + rng.normal(size=(300, 24)) * 0.01
    rates = 8 * np.exp(log_changes.cumsum(axis=1))
    rates[::50, 12] *= 10
    observed_mask = rng.random(rates.shape) > 0.2
    rows = [
        fact(1, f"{e:03}", int(y), f"{rates[e, y]:.6f}")
        for e, y in zip(*np.nonzero(observed_mask))
    ]

    model = common_cycles.fit(
        get_current_rates(make_df(spark, "ods_rates", rows)), factors
    )
    cycles_pdf = model.cycles.toPandas()
    assert set(cycles_pdf["factor_no"]) == {1, 2}
    levels_pdf = cycles_pdf.pivot(index="factor_no", columns="year", values="level")
    loadings_pdf = model.loadings.toPandas().pivot(
        index="entity", columns="factor_no", values="loading"
    )
    predicted = loadings_pdf.to_numpy() @ np.diff(levels_pdf, prepend=0)
    missing_mask = ~(observed_mask[:, 1:] & observed_mask[:, :-1])
    expected = log_changes[:, 1:][missing_mask]
    assert (
        np.square(predicted[missing_mask] - expected).sum()
        < 0.05 * np.square(expected).sum()
    )
    assert (
        cycles_pdf.groupby("factor_no")["explained_share"]
        .first()
        .is_monotonic_decreasing
    )


def make_synthetic_cycles(spark, num_factors, num_years, observed_mask):
    rng = np.random.default_rng(5)
    factor_changes = np.linalg.qr(rng.normal(size=(num_years, num_factors)))[0] * 0.1
    log_changes = rng.normal(size=(len(observed_mask), num_factors)) @ factor_changes.T
    rates = 8 * np.exp(
        (log_changes + rng.normal(size=log_changes.shape) * 0.003).cumsum(axis=1)
    )
    rows = [
        fact(1, f"E{e}", int(y), f"{rates[e, y]:.6f}")
        for e, y in zip(*np.nonzero(observed_mask))
    ]
    return factor_changes, get_current_rates(
        make_df(spark, "ods_rates", [*rows, fact(1, "Lone", 3, 5)])
    )


def test_cycles_recover_true_factor_count(spark):
    _, current_df = make_synthetic_cycles(spark, 13, 60, np.ones((400, 60)))
    assert common_cycles.fit(current_df).cycles.agg(F.max("factor_no")).first()[0] == 13


def test_cycles_fit_nonconsecutive_years_and_include_every_entity(spark):
    years = np.random.default_rng(2).integers(2, 4, (300, 8)).cumsum(axis=1) - 2
    observed_mask = (years[:, :, None] == np.arange(16)).any(axis=1)
    factor_changes, current_df = make_synthetic_cycles(spark, 1, 16, observed_mask)
    model = common_cycles.fit(current_df, factors=1)
    levels = [level for _, level in collect_sorted_rows(model.cycles, "year", "level")]
    assert (
        abs(np.corrcoef(np.diff(levels, prepend=0), factor_changes[1:, 0])[0, 1]) > 0.99
    )
    loadings = {row.entity: row for row in model.loadings.collect()}
    assert [loadings[f"E{e}"].moves_used for e in range(300)] == (
        observed_mask.sum(axis=1) - 1
    ).tolist()
    assert (loadings["Lone"].loading, loadings["Lone"].moves_used) == (0, 0)


def test_cycles_can_span_thousands_of_years(spark):
    rows = [
        fact(1, f"E{e}", y, 5 + (e + 1) * (y % 3))
        for e in range(3)
        for y in range(2_100)
    ]
    model = common_cycles.fit(
        get_current_rates(make_df(spark, "ods_rates", rows)), factors=1
    )
    assert model.cycles.count() == 2_099
    assert all(row.explained_share > 0.95 for row in model.loadings.collect())


@pytest.mark.parametrize("series", [[5], [5, 5, 5], [5, 6]])
def test_cycles_are_finite_with_minimal_data(spark, series):
    facts_df = make_single_entity_df(spark, series)
    model = common_cycles.fit(get_current_rates(facts_df))
    for df in (model.cycles, model.loadings.drop("entity")):
        assert np.isfinite(df.toPandas().to_numpy(float)).all()
