"""Test models against reference computations or simple baselines on held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from countywatch.analytics.units import CASE_KEY, air_actions, get_actions_with_county
from countywatch.definitions import load_sql_definition
from countywatch.functions.dates import leading_date
from countywatch.models.cases import (
    estimate_durations,
    impute_programs,
    predict_case_duration,
    predict_missing_program,
)
from countywatch.models.clusters import cluster_facilities, cluster_by_action_mix
from countywatch.models.escalation import estimate_escalation
from countywatch.models.forecast import (
    forecast_county_actions,
    forecast_monthly_actions,
)
from countywatch.models.risk import predict_repeat_enforcement, predict_repeat_risk
from countywatch.models.wages import fit_wage_elasticity
from countywatch.sources.feeds import AIR_FEED, WATER_FEED
from countywatch.sources.tables import read_air, read_water
from tests.samples import make_air_action, create_feed_df
from tests.support import assert_same_rows, get_data_dir, create_df, run_sql

OBSERVATION_SCHEMA = (
    "county_id bigint, year int, wage bigint, total_enforcements bigint"
)


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


def run_reference_query(name, data_dir):
    columns, rows = run_sql(load_sql_definition(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def compute_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * num_negatives)


def test_escalation_includes_transitions_after_referral(spark):
    histories = {
        "1": [("NV", 0), ("31", 180), ("RF", 181), ("38", 182)],
        "2": [("NV", 0), ("31", 1), ("FP", 182)],
        "3": [("NV", 0)],
    }
    records = [
        make_air_action(ai, *step) for ai, steps in histories.items() for step in steps
    ]
    actions_df = air_actions(create_feed_df(spark, AIR_FEED, records))
    assert_same_rows(
        estimate_escalation(actions_df).collect(),
        [
            ("NV", 3, 1 / 3, 1 + 2 / 3 * 2),
            ("31", 2, 0.5, 2.0),
            ("RF", 1, 1.0, 2.0),
            ("38", 1, 0.0, 1.0),
            ("FP", 1, 0.0, 1.0),
        ],
    )


def test_escalation_converges_on_self_loop(spark):
    records = [make_air_action("1", "NV", day) for day in range(500)] + [
        make_air_action("1", "RF", 500)
    ]
    result_df = estimate_escalation(
        air_actions(create_feed_df(spark, AIR_FEED, records))
    )
    assert_same_rows(
        result_df.collect(), [("NV", 500, 1.0, 501.0), ("RF", 1, 1.0, 1.0)]
    )


def test_escalation_handles_chain_of_over_1000_codes(spark):
    codes = [f"{chr(0x4E00 + i)}x" for i in range(1001)] + ["RF"]
    records = [make_air_action("1", code, day) for day, code in enumerate(codes)]
    result_df = estimate_escalation(
        air_actions(create_feed_df(spark, AIR_FEED, records))
    )
    expected = [(code, 1, 1.0, 1002.0 - i) for i, code in enumerate(codes)]
    assert_same_rows(result_df.collect(), expected)


def test_elasticity_handles_over_2000_years(spark):
    rng = np.random.default_rng(0)
    wages = rng.integers(1, 90_000, (3, 2001))
    counts = rng.integers(30, size=(3, 2001))
    rows = [
        (*idx, int(wages[idx]), int(counts[idx])) for idx in np.ndindex(wages.shape)
    ]
    x, y = (
        logs - logs.mean(axis=0) - logs.mean(axis=1, keepdims=True) + logs.mean()
        for logs in (np.log(wages), np.log1p(counts))
    )
    fit = fit_wage_elasticity(create_df(spark, rows, OBSERVATION_SCHEMA)).first()
    assert fit.elasticity == pytest.approx((x * y).sum() / (x * x).sum(), rel=1e-9)


def test_elasticity_matches_dummy_variable_least_squares(spark):
    rng = random.Random(9)
    # Unbalanced panel: every county has missing years, and counties 0-9 and 10-19 share no year.
    rows = [
        (
            county,
            2000 + 10 * (county // 10) + year,
            rng.randint(1, 90_000),
            rng.randrange(30),
        )
        for county in range(20)
        for year in range(6)
        if rng.random() < 0.7
    ]
    fit = fit_wage_elasticity(
        create_df(spark, [*rows, (30, 2000, 0, 5)], OBSERVATION_SCHEMA)
    ).toPandas()

    dummies = pd.get_dummies(fit[["county_id", "year"]].astype(str), dtype=float)
    design_matrix = np.column_stack([np.log(fit.wage), dummies])
    coefficients = np.linalg.lstsq(
        design_matrix, np.log1p(fit.total_enforcements), rcond=None
    )[0]
    assert len(fit) == len(rows)
    np.testing.assert_allclose(fit.elasticity, coefficients[0], rtol=1e-9)
    np.testing.assert_allclose(
        fit.fitted_level, np.exp(design_matrix @ coefficients), rtol=1e-9
    )


def test_elasticity_is_null_when_wages_are_collinear_with_fixed_effects(spark):
    rows = [
        (county, year, 1000 * county * year, county + year)
        for county in (1, 3)
        for year in (1, 7)
    ]
    fit = fit_wage_elasticity(create_df(spark, rows, OBSERVATION_SCHEMA)).collect()
    assert all(row.elasticity is None and row.fitted_level > 0 for row in fit)


def test_repeat_risk_beats_action_count_baseline_without_leakage(spark, data_dir):
    risk = (
        predict_repeat_enforcement(spark, data_dir)
        .toPandas()
        .set_index("ai")
        .sort_index()
    )
    actions = run_reference_query("distinct_air_actions", data_dir)
    years = actions.action_date.map(lambda date: date.year)
    assert (
        risk.prior_actions.to_dict()
        == actions[years < 2025].groupby("ai").size().to_dict()
    )
    assert (risk.repeated == risk.index.isin(actions.ai[years == 2025])).all()
    assert compute_auc(risk.probability, risk.repeated) > compute_auc(
        risk.prior_actions, risk.repeated
    )
    assert abs(risk.probability.mean() - risk.repeated.mean()) < 0.1

    history_df = air_actions(read_air(spark, data_dir)).where(
        F.year("action_date") < 2025
    )
    history_only_risk = (
        predict_repeat_risk(history_df).toPandas().set_index("ai").sort_index()
    )
    np.testing.assert_allclose(
        history_only_risk.probability, risk.probability, atol=1e-6
    )


def test_repeat_risk_defaults_to_one_half_without_training_data(spark):
    actions_df = air_actions(
        create_feed_df(spark, AIR_FEED, [make_air_action("1", "NV", 0)])
    )
    assert_same_rows(
        predict_repeat_risk(actions_df, year=2022).collect(), [("1", 1, False, 0.5)]
    )


def test_monthly_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, data_dir
):
    forecast = (
        forecast_county_actions(spark, data_dir).orderBy("county", "month").toPandas()
    )
    actions = run_reference_query("distinct_air_actions", data_dir).dropna()
    monthly = actions.groupby(
        ["county", actions.action_date.map(lambda day: day.replace(day=1))]
    )
    counts = monthly.size().to_dict()
    assert len(forecast) == 12 * len(
        {county for county, month in counts if month.year < 2025}
    )
    for row in forecast.itertuples():
        assert row.actual == counts.get((row.county, row.month), 0)
        assert row.last_year == counts.get(
            (row.county, row.month.replace(year=2024)), 0
        )
    mae = forecast[["forecast", "last_year"]].sub(forecast.actual, axis=0).abs().mean()
    assert mae["forecast"] < mae["last_year"]

    history_df = get_actions_with_county(read_air(spark, data_dir)).where(
        F.year("action_date") < 2025
    )
    history_only_forecast = (
        forecast_monthly_actions(history_df).orderBy("county", "month").toPandas()
    )
    np.testing.assert_allclose(history_only_forecast.forecast, forecast.forecast)


def test_clusters_converge_with_inertia_near_best_random_restart(spark, data_dir):
    clusters = (
        cluster_facilities(spark, data_dir).toPandas().set_index("ai").sort_index()
    )
    actions = run_reference_query("distinct_air_actions", data_dir)
    counts = pd.crosstab(actions.ai, actions.code)
    counts = counts[counts.sum(axis=1) >= 5]
    assert clusters.actions.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    def compute_distances(labels):
        centroids = pd.DataFrame(profiles).groupby(labels).mean().to_numpy()
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(labels):
        for _ in range(40):
            labels = compute_distances(labels).argmin(axis=1)
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    labels = clusters.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        clusters.distance, compute_distances(labels)[np.arange(len(labels)), labels]
    )
    assert (compute_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    initial_labels = np.random.default_rng(0).integers(4, size=(20, len(labels)))
    assert (clusters.distance**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, initial_labels)
    )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    codes = {"1": "NV", "2": "NV", "3": "FA"}
    records = [
        make_air_action(ai, code, day) for ai, code in codes.items() for day in range(5)
    ]
    rows = sorted(
        cluster_by_action_mix(
            air_actions(create_feed_df(spark, AIR_FEED, records))
        ).collect()
    )
    assert rows[0].cluster == rows[1].cluster != rows[2].cluster
    assert {row.distance for row in rows} == {0.0}


def test_duration_model_beats_program_median_baseline_without_leakage(spark, data_dir):
    predicted = predict_case_duration(spark, data_dir).toPandas()
    cases = run_reference_query("current_water_cases", data_dir).dropna(subset="issued")
    cases["program"] = cases.program.fillna("none")
    closed = cases.dropna(subset="closed")
    days = pd.Series(
        [(end - start).days for start, end in zip(closed.issued, closed.closed)]
    )
    closed = closed.assign(days=days.to_numpy())
    training = closed[
        (closed.days >= 0) & closed.closed.map(lambda day: day.year < 2025)
    ]
    assert len(predicted) == len(cases) - len(training) - (closed.days < 0).sum()
    assert (
        np.isfinite(predicted.predicted_days).all()
        and (predicted.predicted_days >= 0).all()
    )

    held_out = predicted.merge(closed, on=CASE_KEY)
    assert (held_out.actual_days == held_out.days).all()
    held_out["baseline"] = held_out.program.map(
        training.groupby("program").days.median()
    )
    log_predictions = np.log1p(held_out[["predicted_days", "baseline"]])
    log_mae = log_predictions.sub(np.log1p(held_out.days), axis=0).abs().mean()
    assert log_mae["predicted_days"] < log_mae["baseline"]

    masked_case_closed = when(
        F.year(leading_date("case_closed")) < 2025, col("case_closed")
    )
    water_df = read_water(spark, data_dir).withColumn("case_closed", masked_case_closed)
    merged = predicted.merge(
        estimate_durations(water_df).toPandas(), on=CASE_KEY, how="left"
    )
    np.testing.assert_allclose(
        merged.predicted_days_x, merged.predicted_days_y, rtol=1e-6
    )


def test_program_imputation_beats_media_mode_baseline_without_leakage(spark, data_dir):
    predicted = predict_missing_program(spark, data_dir).orderBy(CASE_KEY).toPandas()
    cases = run_reference_query("current_water_cases", data_dir).fillna(
        {"media": "none"}
    )
    years = cases.enforcement_action_issued.str.extract("^([0-9]{4})")[0].astype(float)
    training = cases[cases.program.notna() & (years < 2025)]
    assert set(predicted[CASE_KEY]) == set(cases[CASE_KEY]) - set(training[CASE_KEY])
    assert set(predicted.predicted_program) <= set(training.program)
    assert predicted.confidence.between(0, 1).all()

    held_out = predicted.dropna().merge(cases[[CASE_KEY, "media"]])
    mode_by_media = training.groupby("media").program.agg(
        lambda programs: programs.mode()[0]
    )
    accuracy = (held_out.predicted_program == held_out.program).mean()
    assert accuracy > (held_out.media.map(mode_by_media) == held_out.program).mean()

    masked_program = when(col(CASE_KEY).isin(list(training[CASE_KEY])), col("program"))
    imputed_df = impute_programs(
        read_water(spark, data_dir).withColumn("program", masked_program)
    )
    assert [
        row.predicted_program for row in imputed_df.orderBy(CASE_KEY).collect()
    ] == list(predicted.predicted_program)


def test_program_imputation_downweights_uninformative_feature(spark):
    rng = random.Random(10)
    programs = ["Dams", "Wells", "Pits", "Farms"]
    cases = [
        {
            CASE_KEY: str(i),
            "ai_id": str(rng.randrange(2000)),
            "media": programs[i % 4],
            "program": programs[i % 4] if rng.random() < 0.3 else rng.choice(programs),
            "enforcement_action_issued": "2024" if i < 4000 else "2025",
        }
        for i in range(5000)
    ]
    predicted = impute_programs(create_feed_df(spark, WATER_FEED, cases)).collect()
    matches_media = [
        row.predicted_program == programs[int(row[CASE_KEY]) % 4] for row in predicted
    ]
    assert np.mean(matches_media) > 0.99


def test_case_models_handle_empty_training_set(spark):
    case = {CASE_KEY: "W-1", "enforcement_action_issued": "2024-12-22"}
    water_df = create_feed_df(spark, WATER_FEED, [case])
    assert_same_rows(estimate_durations(water_df).collect(), [("W-1", None, 10.0)])
    assert_same_rows(impute_programs(water_df).collect(), [("W-1", None, None, None)])


def test_duration_model_handles_single_training_case(spark):
    training_dates = {
        "enforcement_action_issued": "2024-01-01",
        "case_closed": "2024-01-31",
    }
    cases = [
        {CASE_KEY: "W-1", **training_dates},
        {CASE_KEY: "W-2", "enforcement_action_issued": "2025-03-01"},
    ]
    water_df = create_feed_df(spark, WATER_FEED, cases)
    assert_same_rows(estimate_durations(water_df).collect(), [("W-2", None, 30.0)])
