"""Tests for the models: holdout accuracy, data leakage and robustness to edge cases."""

import math
import random
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from landfall.functions.dates import date_to_sas_day
from landfall.learning import queries, seasonal_fit
from landfall.periods import Period
from tests.support import make_arrival, data_dir, collect_sorted, run_sql, write_inputs

CATEGORIES = {"Business", "Pleasure", "Student"}
SUMMER = date(2016, 7, 1)
WINTER = date(2016, 12, 10)
both_scales = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


@both_scales
def test_forecast_beats_port_mean_baseline(spark, scale):
    history = queries.FORECAST_HISTORY
    mean_sql = f"""
        SELECT i94port, count(*) / {len(history)}
        FROM raw_arrivals JOIN ports ON i94port = port_code
        WHERE floor(arrdate)
            BETWEEN {date_to_sas_day(history.first)} AND {date_to_sas_day(history.last)}
        GROUP BY ALL
    """
    port_means = dict(collect_sorted(run_sql(mean_sql, data_dir(scale))))
    rows = queries.forecast_port_arrivals(spark, data_dir(scale)).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 28 * len(port_means)
    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error < 0.9 * sum(
        (port_means[row.port_code] - row.actual) ** 2 for row in rows
    )


def test_forecast_trains_from_first_port_arrival_without_leakage(spark, tmp_path):
    ports = [("AAA", None, None), ("BBB", None, None), ("NEW", None, None)]
    train_rows = [
        make_arrival(day) for day in Period(date(2016, 9, 1), date(2016, 12, 3)).days()
    ] * 5
    train_rows.append(make_arrival(date(2016, 12, 3), port="BBB"))
    holdout_rows = [make_arrival(WINTER)] * 99 + [make_arrival(WINTER, port="NEW")]
    without_holdout, with_holdout = (
        collect_sorted(
            queries.forecast_port_arrivals(
                spark, write_inputs(tmp_path / name, **tables)
            )
        )
        for name, tables in {
            "quiet": {"raw_arrivals": train_rows, "ports": ports},
            "busy": {"raw_arrivals": train_rows + holdout_rows, "ports": ports},
        }.items()
    )
    assert [row[3] for row in without_holdout] == [row[3] for row in with_holdout]
    assert [row[:3] for row in with_holdout if row[2]] == [("AAA", WINTER, 99)]
    assert [row[3] for row in with_holdout] == pytest.approx(
        [5] * 28 + [0] * 28, abs=0.05
    )


def test_duplicate_spike_is_not_treated_as_seasonality(spark, tmp_path):
    rows = [make_arrival(day) for day in queries.FORECAST_HISTORY.days()] * 10
    rows += [make_arrival(date(2016, 11, 30))] * 2000
    input_dir = write_inputs(tmp_path, raw_arrivals=rows, ports=[("AAA", None, None)])
    forecasts = [
        row.forecast
        for row in queries.forecast_port_arrivals(spark, input_dir).collect()
    ]
    assert forecasts == pytest.approx([10] * 28, abs=1)


def run_forecast(arrivals_by_day: dict[int, int]) -> pa.Table:
    days, counts = zip(*arrivals_by_day.items())
    port_history = {"port_code": ["A"] * len(days), "day": days, "arrivals": counts}
    return seasonal_fit.forecast_port(
        pa.table(port_history), [1.0] * 7, history=338, horizon=28
    )


@pytest.mark.parametrize("first", [0, 9, 22])
@pytest.mark.parametrize("size", [30, 1000, 300_000])
def test_forecast_beats_mean_baseline_on_periodic_bursts(first, size):
    burst_days = range(first, 338, 23)
    forecast = run_forecast(dict.fromkeys(burst_days, size))["forecast"].to_numpy()
    actual = size * (np.arange(338, 366) % 23 == first)
    assert sum((forecast - actual) ** 2) < 0.1 * sum(
        (size * len(burst_days) / 338 - actual) ** 2
    )


def test_forecast_preserves_irregular_burst_volume_across_scales():
    burst_days = random.Random(6).sample(range(338), 12)
    low_volume, high_volume = (
        run_forecast(dict.fromkeys(burst_days, size))["forecast"].to_numpy()
        for size in (30, 3000)
    )
    assert high_volume == pytest.approx(100 * low_volume, rel=0.1)
    assert high_volume.mean() == pytest.approx(12 * 3000 / 338, rel=0.5)


def test_fit_reports_non_convergence(monkeypatch):
    linear_trend = {day: 1 + day for day in range(338)}
    assert all(run_forecast(linear_trend)["converged"].to_pylist())
    monkeypatch.setattr(seasonal_fit, "_NEWTON_STEPS", 1)
    assert not any(run_forecast(linear_trend)["converged"].to_pylist())


@both_scales
def test_stay_model_beats_global_median_baseline(spark, scale):
    median_sql = f"""
        SELECT median(floor(depdate) - floor(arrdate)) FROM raw_arrivals
        WHERE arrdate < {date_to_sas_day(queries.HOLDOUT_START_DATE)}
            AND floor(depdate) - floor(arrdate) BETWEEN 0 AND 365
    """
    ((median,),) = collect_sorted(run_sql(median_sql, data_dir(scale)))
    labeled_rows = (
        queries.predict_stay_length(spark, data_dir(scale))
        .dropna(subset="stay_days")
        .collect()
    )
    mae = fmean(abs(row.predicted_days - row.stay_days) for row in labeled_rows)
    assert mae < 0.8 * fmean(abs(median - row.stay_days) for row in labeled_rows)


def test_stay_model_trains_only_on_valid_rows_before_holdout(spark, tmp_path):
    def make_stay(day, stay_days, visatype, **overrides):
        return make_arrival(
            day,
            depdate=date_to_sas_day(day) + stay_days,
            visatype=visatype,
            **overrides,
        )

    rows = [make_stay(SUMMER, 4, "short")] * 30 + [
        make_stay(SUMMER, 90, "long", i94visa=3)
    ] * 20
    rows += [make_stay(SUMMER, 900, "short"), make_stay(SUMMER, -5, "long")] * 40
    rows += [make_stay(WINTER, 300, "short")] * 50 + [
        make_stay(WINTER, 900, "long", i94cit=None)
    ]
    rows += [
        make_stay(WINTER, 1, "unseen", i94visa=3),
        make_stay(WINTER, 1, None, i94visa=None),
    ]
    result = queries.predict_stay_length(
        spark, write_inputs(tmp_path, raw_arrivals=rows)
    ).collect()
    assert len(result) == 53
    assert {
        (row.visatype, row.stay_days, round(row.predicted_days, 6)) for row in result
    } == {
        ("short", 300, 4),
        ("long", None, 90),
        ("unseen", 1, 90),
        (None, 1, 4),
    }


@both_scales
def test_imputation_has_high_recall_for_each_category(spark, scale):
    matches_by_category = defaultdict(list)
    for row in queries.impute_visa_category(spark, data_dir(scale)).collect():
        matches_by_category[row.visa_category].append(
            row.predicted_category == row.visa_category
        )
    assert min(fmean(matches_by_category[category]) for category in CATEGORIES) > 0.95


def test_imputation_avoids_label_leakage_and_falls_back_to_age(spark, tmp_path):
    rows = [make_arrival(SUMMER, i94visa=2, visatype="P", i94bir=50)] * 200
    rows += [make_arrival(SUMMER, i94visa=3, visatype="S", i94bir=20)] * 10
    rows += [make_arrival(WINTER, admnum=1, i94visa=1, visatype="S")] * 300
    rows += [make_arrival(SUMMER, admnum=2, i94visa=None, i94bir=21)]
    rows += [make_arrival(SUMMER, admnum=3, arrdate=None, visatype="p")]
    input_dir = write_inputs(tmp_path, raw_arrivals=rows)
    result = queries.impute_visa_category(spark, input_dir).collect()
    assert len(result) == 302
    predictions = {(row.admnum, row.predicted_category) for row in result}
    assert predictions == {(1, "Student"), (2, "Student"), (3, "Pleasure")}


@pytest.mark.parametrize("training", ["awkward", "none"])
def test_predictions_are_valid_with_edge_case_or_empty_training_data(
    spark, folders, tmp_path, training
):
    input_dir = folders.get(training) or write_inputs(
        tmp_path, raw_arrivals=[make_arrival(WINTER)]
    )
    predictions = [
        row[-1] for row in collect_sorted(queries.predict_stay_length(spark, input_dir))
    ]
    predictions += [
        row[-1]
        for row in collect_sorted(queries.forecast_port_arrivals(spark, input_dir))
    ]
    assert predictions and all(0 <= prediction < math.inf for prediction in predictions)
    categories = {
        row[-1]
        for row in collect_sorted(queries.impute_visa_category(spark, input_dir))
    }
    assert categories and categories <= CATEGORIES


def assert_good_clusters(spark, input_dir: str) -> None:
    monthly_counts_sql = """
        SELECT i94port, month(DATE '1960-01-01' + floor(arrdate)::INT), count(*)
        FROM raw_arrivals JOIN ports ON i94port = port_code
        WHERE floor(arrdate) BETWEEN 20454 AND 20819 GROUP BY ALL
    """
    counts_by_port = defaultdict(lambda: np.zeros(12))
    for port, month, arrivals in collect_sorted(run_sql(monthly_counts_sql, input_dir)):
        counts_by_port[port][month - 1] = arrivals
    rows = queries.cluster_port_seasons(spark, input_dir).collect()
    assert dict(row[:2] for row in rows) == {
        p: n.sum() for p, n in counts_by_port.items() if n.sum() >= 50
    }

    monthly_counts = np.array([counts_by_port[row.port_code] for row in rows])
    profiles = monthly_counts / monthly_counts.sum(axis=1, keepdims=True)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(min(4, len(np.unique(profiles, axis=0)))))

    def compute_centroid_distances(assignments):
        centroids = np.array(
            [profiles[assignments == cluster].mean(axis=0) for cluster in assignments]
        )
        return np.linalg.norm(profiles - centroids, axis=1), centroids

    distances, centroids = compute_centroid_distances(labels)
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    for centroid in centroids:
        assert (distances <= np.linalg.norm(profiles - centroid, axis=1) + 1e-3).all()
    peak_quarter_distances, _ = compute_centroid_distances(
        monthly_counts.reshape(-1, 4, 3).sum(axis=2).argmax(axis=1)
    )
    assert (distances**2).sum() <= (peak_quarter_distances**2).sum() + 1e-12


@both_scales
def test_clusters_ports_in_test_datasets(spark, scale):
    assert_good_clusters(spark, data_dir(scale))


@pytest.mark.parametrize("shapes", [1, 3, 9])
def test_clusters_when_all_ports_peak_in_one_quarter(spark, tmp_path, shapes):
    rng = random.Random(shapes)
    months_by_profile = [rng.choices([1, 2, 3], k=50) for _ in range(shapes)]
    ports = [(f"P{i}", None, None) for i in range(12)]
    rows = [
        make_arrival(date(2016, month, 1), port=code)
        for i, (code, _, _) in enumerate(ports)
        for month in months_by_profile[i % shapes]
    ]
    assert_good_clusters(spark, write_inputs(tmp_path, raw_arrivals=rows, ports=ports))
