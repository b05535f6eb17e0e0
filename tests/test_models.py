"""Tests that models beat their baselines on held-out data, avoid leakage and can be reloaded."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from quayside.models.canal import canal_baseline_forecast
from quayside.models.ports import (
    PROFILE_MEASURES,
    predict_depths,
    port_depth_model,
    port_segments,
)
from quayside.models.routes import (
    predict_risk_levels,
    route_duration_model,
    route_risk_classifier,
    predict_durations,
)
from quayside.sources.tables import PORTS, ROUTES, load
from tests.support import run_reference_sql, read_csv_folder, read_rows, write_tables


def filter_by_split(rows, split):
    return [row for row in rows if row.split == split]


def mean_absolute_error(pairs):
    return statistics.fmean(abs(a - b) for a, b in pairs)


def assert_reported_metrics(output_dir, model_metric, baseline_metric):
    (report,) = read_csv_folder(output_dir / "held_out")
    assert (float(report["model"]), float(report["baseline"])) == pytest.approx(
        (model_metric, baseline_metric)
    )


def assert_rescored_matches(rows, rescored_df, prediction_col):
    predictions = dict(rescored_df.select("row_no", prediction_col).collect())
    assert all(predictions[row.row_no] == row[prediction_col] for row in rows)


def test_risk_classifier_beats_majority_class_baseline(spark, sample, tmp_path):
    rows = route_risk_classifier(spark, sample, str(tmp_path)).collect()
    majority_class = statistics.mode(
        row.risk_level for row in filter_by_split(rows, "train")
    )
    accuracy = statistics.fmean(
        r.risk_level == r.predicted_level for r in filter_by_split(rows, "test")
    )
    baseline_accuracy = statistics.fmean(
        r.risk_level == majority_class for r in filter_by_split(rows, "test")
    )
    assert accuracy >= baseline_accuracy + 0.15
    assert_reported_metrics(tmp_path / "route_risk", accuracy, baseline_accuracy)
    model = LogisticRegressionModel.load(f"{tmp_path}/route_risk/model")
    assert_rescored_matches(
        rows, predict_risk_levels(load(spark, sample, ROUTES), model), "predicted_level"
    )


def test_duration_model_beats_constant_speed_baseline(spark, sample, tmp_path):
    rows = route_duration_model(spark, sample, str(tmp_path)).collect()
    mae = mean_absolute_error(
        (r.predicted_minutes, r.actual_minutes) for r in filter_by_split(rows, "test")
    )
    baseline_mae = mean_absolute_error(
        (r.distance_km / 70 * 60, r.actual_minutes)
        for r in filter_by_split(rows, "test")
    )
    assert mae <= 0.8 * baseline_mae
    assert_reported_metrics(tmp_path / "route_duration", mae, baseline_mae)
    model = LinearRegressionModel.load(f"{tmp_path}/route_duration/model")
    assert_rescored_matches(
        rows, predict_durations(load(spark, sample, ROUTES), model), "predicted_minutes"
    )


def test_depth_model_beats_median_baseline(spark, sample, tmp_path):
    rows = port_depth_model(spark, sample, str(tmp_path)).collect()
    median = statistics.median(
        row.actual_depth for row in filter_by_split(rows, "train")
    )
    mae = mean_absolute_error(
        (r.predicted_depth, r.actual_depth) for r in filter_by_split(rows, "test")
    )
    baseline_mae = mean_absolute_error(
        (median, r.actual_depth) for r in filter_by_split(rows, "test")
    )
    assert mae <= 0.8 * baseline_mae
    assert_reported_metrics(tmp_path / "port_depth", mae, baseline_mae)
    model = LinearRegressionModel.load(f"{tmp_path}/port_depth/model")
    assert_rescored_matches(
        rows, predict_depths(load(spark, sample, PORTS), model), "predicted_depth"
    )


@pytest.mark.parametrize(
    ("job", "table", "label", "other", "prediction"),
    [
        (route_risk_classifier, "road_routes", "risk_level", "High", "predicted_level"),
        (
            route_duration_model,
            "road_routes",
            "duration_minutes",
            200.0,
            "predicted_minutes",
        ),
        (port_depth_model, "ports", "max_depth", "99", "predicted_depth"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample, tmp_path, job, table, label, other, prediction
):
    rows = [
        {**r, label: other} if r["row_no"] % 5 == 0 else r
        for r in read_rows(sample, table)
    ]
    before, after = (
        dict(job(spark, input_dir).select("row_no", prediction).collect())
        for input_dir in (sample, write_tables(tmp_path, **{table: rows}))
    )
    assert before == after


@pytest.mark.parametrize("folder", ["messy", "empty"])
def test_eligible_rows_get_expected_split_and_valid_prediction(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def get_expected_split(row, is_labelled, unlabelled_split):
        return (
            unlabelled_split
            if not is_labelled
            else "train" if row["row_no"] % 5 else "test"
        )

    def get_splits(rows):
        return {row.row_no: row.split for row in rows}

    routes = [
        row
        for row in run_reference_sql(data_dir, "typed_routes")
        if (row["distance_km"] or 0) > 0
    ]
    valid_routes = [
        row
        for row in routes
        if (row["duration_minutes"] or 0) > 0 and not row["implausible"]
    ]
    risk_levels = ("Low", "Medium", "High")

    risk_predictions = route_risk_classifier(spark, data_dir).collect()
    assert get_splits(risk_predictions) == {
        row["row_no"]: get_expected_split(
            row, row["risk_level"] in risk_levels, "unlabelled"
        )
        for row in valid_routes
    }
    assert all(row.predicted_level in risk_levels for row in risk_predictions)
    duration_predictions = route_duration_model(spark, data_dir).collect()
    assert get_splits(duration_predictions) == {
        r["row_no"]: get_expected_split(r, r in valid_routes, "repair") for r in routes
    }
    assert all(0 <= row.predicted_minutes < math.inf for row in duration_predictions)
    ports = run_reference_sql(data_dir, "typed_ports")
    depth_predictions = port_depth_model(spark, data_dir).collect()
    assert get_splits(depth_predictions) == {
        port["row_no"]: get_expected_split(
            port, port["max_depth"] is not None, "missing"
        )
        for port in ports
    }
    assert all(math.isfinite(row.predicted_depth) for row in depth_predictions)


def test_models_fit_on_single_training_row(spark, tmp_path):
    port = {"max_depth": "12", "congestion_index": 0.5, "annual_teu_millions": 1.0}
    route = {"distance_km": 100.0, "duration_minutes": 75.0, "risk_level": "Low"}
    input_dir = write_tables(tmp_path, ports=[port], road_routes=[route])
    assert route_risk_classifier(spark, input_dir).first().predicted_level == "Low"
    assert route_duration_model(
        spark, input_dir
    ).first().predicted_minutes == pytest.approx(75)
    assert port_depth_model(spark, input_dir).first().predicted_depth == pytest.approx(
        12
    )
    assert port_segments(spark, input_dir).first().squared_distance == 0


def test_port_segments_have_low_inertia_and_correct_centroid_distances(
    spark, data_dir, sample, tmp_path
):
    rows = port_segments(spark, data_dir, str(tmp_path)).collect()
    ports = run_reference_sql(data_dir, "clean_ports")
    features = {
        port["row_no"]: [port[name] for name in PROFILE_MEASURES] for port in ports
    }
    assert sorted(r.row_no for r in rows) == sorted(
        n for n, values in features.items() if None not in values
    )
    assert len(read_parquet_tuples(spark, tmp_path / "port_segments/scaling")) == len(
        PROFILE_MEASURES
    )
    if not rows:
        return
    points = np.array([features[row.row_no] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    saved_centroids = read_parquet_tuples(spark, tmp_path / "port_segments/centres")
    assert np.array(sorted(saved_centroids))[:, 1:] == pytest.approx(centroids)
    squared_distances = ((points - centroids[segments]) ** 2).sum(axis=1)
    assert [row.squared_distance for row in rows] == pytest.approx(squared_distances)
    if data_dir == sample:
        assert squared_distances.sum() <= 0.55 * (points**2).sum()


def read_parquet_tuples(spark, path):
    return [tuple(row) for row in spark.read.parquet(str(path)).collect()]


def test_forecast_beats_historical_mean_baseline(spark, sample, tmp_path):
    forecasts = canal_baseline_forecast(spark, sample, str(tmp_path)).collect()
    forecasts_by_key = {(row.waterway_id, row.year_month): row for row in forecasts}
    history, test_pairs = defaultdict(list), []
    for row in run_reference_sql(sample, "clean_canal_traffic"):
        if not row["is_crisis"] and row["total_transits"] is not None:
            if row["date"].year < 2024:
                history[row["waterway_id"]].append(row)
            elif forecast := forecasts_by_key.get(
                (row["waterway_id"], row["year_month"])
            ):
                test_pairs.append((forecast, row["total_transits"]))

    eligible_ids = [
        w for w, rows in history.items() if len({r["year_month"] for r in rows}) >= 24
    ]
    assert Counter(row.waterway_id for row in forecasts) == dict.fromkeys(
        eligible_ids, 12
    )
    for row in forecasts:
        totals = [r["total_transits"] for r in history[row.waterway_id]]
        assert row.flat_mean == pytest.approx(statistics.fmean(totals))
    mae = mean_absolute_error((row.forecast, actual) for row, actual in test_pairs)
    baseline_mae = mean_absolute_error(
        (row.flat_mean, actual) for row, actual in test_pairs
    )
    assert mae <= 0.7 * baseline_mae
    assert_reported_metrics(tmp_path / "canal_baseline", mae, baseline_mae)


def test_forecast_captures_seasonality_and_trend_and_clamps_at_zero(spark, tmp_path):
    def make_monthly_rows(waterway_id, years, traffic_fn):
        return [
            {
                "waterway_id": waterway_id,
                "date": f"{y}-{m:02d}-01",
                "total_transits": traffic_fn(y - 2024, m),
                "event_flag": "Normal",
            }
            for y in years
            for m in range(1, 13)
        ]

    growing = make_monthly_rows(1, [2021, 2023], lambda t, m: 1000 + 30 * t + m * m)
    declining = make_monthly_rows(2, [2022, 2023], lambda t, m: -100 * t - 90)
    short_history = make_monthly_rows(3, [2023, 2023, 2024], lambda t, m: 5)
    input_dir = write_tables(
        tmp_path, canal_traffic=growing + declining + short_history
    )
    rows = (
        canal_baseline_forecast(spark, input_dir)
        .orderBy("waterway_id", "year_month")
        .collect()
    )
    expected = [1000 + m * m for m in range(1, 13)] + [0] * 12
    assert [row.forecast for row in rows] == pytest.approx(expected)
