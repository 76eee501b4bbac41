"""Test that models outperform simple baselines on held-out orders, without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, reverse, when

from labledger.definitions import expand_sql
from labledger.functions.dates import timestamp_literal
from labledger.models import orders, queries, volume
from labledger.models.segments import physician_segments
from labledger.operators.enrich import parse_order_time
from labledger.sources.tables import TableCatalog
from tests.helpers import make_dump, order, run_sql, collect_values


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def history(folder):
    query = """
        SELECT DISTINCT * REPLACE (amount::DOUBLE AS amount)
        FROM $timed_dump LEFT JOIN $clean_status USING (accession_status)"""
    return run_sql(expand_sql(query), folder).to_pandas()


def area_under_curve(scores, is_positive):
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    rank_sum = scores.rank()[is_positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def test_risk_model_auc_is_at_least_per_test_baseline(spark, folder, history):
    train = history[history.order_ts < "2025-12-10"]
    train_labels = train.status_clean == "Problem Case"
    scored = queries.problem_case_risk(spark, folder).toPandas()
    rate_by_test = scored.test_ordered.map(
        train_labels.groupby(train.test_ordered).mean()
    )
    baseline_auc = area_under_curve(
        rate_by_test.fillna(train_labels.mean()), scored.is_problem
    )

    assert len(scored) == (history.order_ts >= "2025-12-10").sum()
    assert area_under_curve(scored.risk, scored.is_problem) >= baseline_auc
    assert scored.risk.mean() == pytest.approx(scored.is_problem.mean(), abs=0.03)


def test_amount_estimates_outperform_per_test_median_baseline(spark, folder, history):
    train = history[(history.amount > 0) & (history.order_ts < "2026-01-01")]
    scored = queries.estimate_missing_amounts(spark, folder).toPandas()
    actual = scored.amount.astype(float)
    median_by_test = scored.test_ordered.map(
        train.groupby("test_ordered").amount.median()
    )

    def median_relative_error(estimates):
        return ((estimates - actual).abs() / actual).median()

    assert actual.isna().sum() == history.amount.isna().sum()
    assert median_relative_error(
        scored.estimated_amount
    ) <= 0.8 * median_relative_error(median_by_test.fillna(train.amount.median()))


def test_delay_predictions_outperform_median_baseline(spark, folder, history):
    hours = (history.accession_ts - history.order_ts).dt.total_seconds() / 3600
    median_delay = hours[
        hours.between(0, 2160) & (history.accession_ts < "2025-12-10")
    ].median()
    scored = queries.predict_accession_delay(spark, folder).toPandas()
    actual = hours.where(hours.between(0, 2160), -1)[history.order_ts >= "2025-12-10"]
    assert sorted(scored.actual_hours.fillna(-1)) == pytest.approx(sorted(actual))
    error = (scored.predicted_hours - scored.actual_hours).abs().median()
    assert error <= 0.7 * (median_delay - scored.actual_hours).abs().median()


def test_forecast_outperforms_seasonal_naive_baseline(spark, folder, history):
    counts = (
        history.groupby(["test_ordered", history.order_ts.dt.date]).size().to_dict()
    )
    forecast = queries.forecast_test_volume(spark, folder).collect()
    error = baseline_error = 0
    for test, day, actual, predicted in forecast:
        assert actual == counts.get((test, day), 0)
        error += abs(predicted - actual)
        baseline_error += abs(
            counts.get((test, date(2026, 1, 1 + (day.day - 1) % 7)), 0) - actual
        )
    assert (
        len(forecast)
        == 14 * history[history.order_ts < "2026-01-08"].test_ordered.nunique()
    )
    assert error <= 0.95 * baseline_error


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, folder, history):
    segments = queries.physician_segments(spark, folder).toPandas()
    priced = history[(history.amount > 0) & (history.order_ts < "2026-01-22")]
    priced = priced.assign(
        age=(pd.Timestamp("2026-01-22") - priced.order_ts.dt.floor("D")).dt.days
    )
    expected_features = priced.groupby("physician_name").agg(
        n_rows=("amount", "size"),
        amount_total=("amount", "sum"),
        idle_days=("age", "min"),
    )
    actual_features = (
        segments.set_index("physician_name")
        .sort_index()[expected_features.columns]
        .astype(float)
    )
    pd.testing.assert_frame_equal(actual_features, expected_features.astype(float))
    log_features = np.log1p(segments[expected_features.columns].astype(float))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(segments.segment).mean().to_numpy()
    nearest_centroid = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert set(segments.segment) == set(range(5))
    assert (nearest_centroid == segments.segment).mean() >= 0.95
    assert compute_inertia(segments.segment) <= compute_inertia(
        pd.qcut(log_features.amount_total, 5, labels=False)
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (orders.problem_case_risk, "accession_status"),
        (orders.estimate_missing_amounts, "amount"),
        (orders.predict_accession_delay, "accession_raw"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, store, job, outcome
):
    split_date = date(2025, 12, 5)
    dump = TableCatalog(spark, str(awkward_dir)).dump
    perturbed = col(outcome) * 2 if outcome == "amount" else reverse(outcome)
    perturbed = when(
        parse_order_time() >= timestamp_literal(split_date), perturbed
    ).otherwise(col(outcome))
    original_predictions, perturbed_predictions = (
        sorted(row[-1] for row in job(df, store, split_date).collect())
        for df in (dump, dump.withColumn(outcome, perturbed))
    )
    assert np.isfinite(original_predictions).all() and min(original_predictions) > 0
    assert original_predictions == pytest.approx(perturbed_predictions, rel=1e-6)
    assert len(store.tables()) == 1


def test_delay_and_segment_models_handle_edge_case_rows(spark, awkward_dir):
    hours = [
        row[-1]
        for row in queries.predict_accession_delay(spark, str(awkward_dir)).collect()
    ]
    assert np.isfinite(hours).all() and min(hours) >= 0
    segments = queries.physician_segments(spark, str(awkward_dir)).collect()
    assert {row.segment for row in segments} <= set(range(5))


def test_all_identical_physicians_form_a_single_segment(spark):
    dump = make_dump(spark, order(physician_name="D1"), order(physician_name="D2"))
    assert collect_values(physician_segments(dump, date(2026, 1, 1)), "segment") == [
        0,
        0,
    ]


def test_future_orders_do_not_leak_into_forecast(spark, awkward_dir):
    start_date = date(2025, 12, 5)
    dump = TableCatalog(spark, str(awkward_dir)).dump
    full_data_forecast, past_only_forecast = (
        {
            row[:2]: row[-1]
            for row in volume.forecast_test_volume(df, start_date).collect()
        }
        for df in (dump, dump.where(parse_order_time() < timestamp_literal(start_date)))
    )
    assert (
        full_data_forecast == pytest.approx(past_only_forecast)
        and min(full_data_forecast.values()) >= 0
    )
