"""Machine learning tests. Predictive models are evaluated on held-out trips."""

import json
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.learning import queries, training
from cabstand.learning.anomalies import anomaly_scores
from cabstand.learning.clusters import cluster_profiles, hourly_profiles
from cabstand.learning.forecast import forecast_pickups
from cabstand.learning.trip_models import DurationModel, FareModel, TipModel
from cabstand.models.fact import fact_rows
from cabstand.models.trips import get_clean_trips
from cabstand.sources.raw import Sources
from cabstand.sources.tables import create_local_df
from tests.made_up import NOON, make_trip
from tests.support import get_data_folder, collect_sorted_rows


def read_metrics(output_dir) -> dict:
    return json.loads(next((output_dir / "metrics").glob("[0-9]*.json")).read_text())


@pytest.mark.parametrize(
    ("query", "error_ratio"),
    [(queries.fare_estimate_model, 0.2), (queries.trip_duration_model, 0.45)],
)
def test_regression_models_outperform_median_baseline(
    spark, tmp_path, query, error_ratio
):
    scores = query(spark, get_data_folder("sf0.001"), str(tmp_path)).collect()
    metrics = read_metrics(tmp_path)
    mae = np.mean([abs(float(actual) - predicted) for _, actual, predicted in scores])
    assert mae == pytest.approx(metrics["mean_absolute_error"])
    assert mae <= error_ratio * metrics["baseline_error"]


def test_tip_probabilities_rank_generous_trips_higher(spark, tmp_path):
    scores_pdf = queries.generous_tip_model(
        spark, get_data_folder("sf0.01"), str(tmp_path)
    ).toPandas()
    n_pos = scores_pdf.generous.sum()
    n_neg = (~scores_pdf.generous).sum()
    auc = (
        scores_pdf.probability.rank()[scores_pdf.generous].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.72
    assert auc == pytest.approx(read_metrics(tmp_path)["area_under_roc"], abs=0.001)


@pytest.mark.parametrize(
    "model", [FareModel(), DurationModel(), TipModel()], ids=lambda model: model.output
)
def test_edge_case_trips_get_finite_predictions_without_target_leakage(
    spark, tables, tmp_path, model
):
    trips_df = fact_rows(Sources(spark, tables))
    holdout_df = trips_df.where("pickup_datetime >= '2019-06-01'")
    trial = model.run_trial(trips_df, date(2019, 6, 1), str(tmp_path))
    predictions = collect_sorted_rows(trial.scores, "trip_id", model.output)
    assert len(predictions) == holdout_df.where(model.eligible).count()
    assert all(math.isfinite(value) and value >= 0 for _, value in predictions)

    target_column = "tip_amount" if isinstance(model, TipModel) else model.truth
    masked_df = (
        holdout_df.where(model.eligible)
        .withColumn(target_column, F.lit(7))
        .drop("total_amount", "dropoff_datetime")
    )
    assert (
        collect_sorted_rows(
            model.score(masked_df, trial.model_path), "trip_id", model.output
        )
        == predictions
    )


def test_trips_are_scored_with_empty_training_set(tmp_path, sources_of):
    trial = TipModel().run_trial(
        fact_rows(sources_of([make_trip()])), date(2019, 1, 1), str(tmp_path / "trial")
    )
    assert collect_sorted_rows(trial.scores, "generous", "probability") == [
        (False, 0.5)
    ]
    assert trial.metrics["training_trips"] == 0


def test_forecast_outperforms_seasonal_naive_baseline(spark, tmp_path):
    forecast_pdf = queries.zone_demand_forecast(
        spark, get_data_folder("sf0.01"), str(tmp_path)
    ).toPandas()
    raw_df = Sources(spark, get_data_folder("sf0.01")).yellow.select(
        "vendorid", "tpep_pickup_datetime", "pulocationid"
    )
    trips_pdf = raw_df.dropna().distinct().toPandas()
    counts = (
        trips_pdf.groupby(
            [trips_pdf.pulocationid, trips_pdf.tpep_pickup_datetime.dt.date]
        )
        .size()
        .to_dict()
    )
    zone_days = list(zip(forecast_pdf.location_id, forecast_pdf.forecast_date))
    last_week_counts = [
        counts.get((zone, date(2019, 6, 24 + day.weekday())), 0)
        for zone, day in zone_days
    ]

    assert len(set(zone_days)) == 265 * 28
    assert list(forecast_pdf.actual_trips) == [
        counts.get(zone_day, 0) for zone_day in zone_days
    ]
    error, baseline_error = (
        (forecast_pdf.actual_trips - predicted).abs().sum()
        for predicted in (forecast_pdf.forecast_trips, last_week_counts)
    )
    assert read_metrics(tmp_path) == {
        "absolute_error": error,
        "baseline_error": baseline_error,
    }
    assert error <= 0.87 * baseline_error


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    start = date(2019, 7, 1)
    days = [start + timedelta(days=offset) for offset in range(-70, 7)]
    rows = [
        (1, day, 10**6 if day >= start else 100 + 50 * day.weekday()) for day in days
    ]
    rows += [(2, day, 0) for day in days]
    daily_df = create_local_df(
        spark, rows, {"location_id": "int", "day": "date", "trips": "bigint"}
    )
    forecast_df = forecast_pickups(daily_df, start)
    values = [
        value
        for *_, value in collect_sorted_rows(
            forecast_df, "location_id", "forecast_date", "forecast_trips"
        )
    ]
    assert values == [100, 150, 200, 250, 300, 350, 400] + [0] * 7


def test_zone_clusters_converge_with_low_within_cluster_variance(spark, tmp_path):
    data_dir = get_data_folder("sf0.01")
    assignments = collect_sorted_rows(
        queries.zone_profile_clusters(spark, data_dir, str(tmp_path / "means"))
    )
    profiles = collect_sorted_rows(
        hourly_profiles(get_clean_trips(Sources(spark, data_dir)))
    )
    assert [row[:2] for row in assignments] == [row[:2] for row in profiles]
    points = np.array([row[2] for row in profiles])
    labels = np.array([row[2] for row in assignments])
    cluster_ids = sorted(set(labels))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), np.searchsorted(cluster_ids, labels)
    ]

    assert len(cluster_ids) == 4
    assert cluster_ids == [
        min(zone for zone, _, label in assignments if label == cluster_id)
        for cluster_id in cluster_ids
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).all()
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "means")), "cluster_id", "profile"
    )
    np.testing.assert_allclose([profile for _, profile in stored_centroids], centroids)


def test_few_distinct_profiles_each_form_a_cluster(spark):
    rows = [(1, 50, [1.0, 0.0]), (2, 50, [0.5, 0.5]), (3, 60, [1.0, 0.0])]
    profiles_df = create_local_df(
        spark,
        rows,
        {"location_id": "bigint", "trips": "bigint", "profile": "array<double>"},
    )
    assert collect_sorted_rows(
        cluster_profiles(profiles_df), "location_id", "cluster_id"
    ) == [(1, 1), (2, 2), (3, 1)]


def test_injected_outliers_get_highest_anomaly_scores(sources_of):
    rng = random.Random(0)

    def build_trip(
        second: int, miles: float, minutes: float, fare: float, vendor: int = 1
    ) -> dict:
        return make_trip(
            NOON + timedelta(seconds=second),
            minutes,
            trip_distance=miles,
            fare_amount=fare,
            vendorid=vendor,
        )

    distances = [rng.uniform(1.8, 2.4) for _ in range(500)]
    normal_trips = [
        build_trip(i, miles, miles * rng.uniform(4, 6), 3 + 3 * miles)
        for i, miles in enumerate(distances)
    ]
    outlier_trips = [
        build_trip(0, 2, 10, 45, vendor=2),
        build_trip(1, 2, 170, 9, vendor=2),
        build_trip(2, 0.01, 10, 9, vendor=2),
    ]
    trip_with_nulls = make_trip(
        datetime(2019, 1, 1), None, trip_distance=None, fare_amount=None
    )
    fact_df = fact_rows(sources_of([*normal_trips, *outlier_trips, trip_with_nulls]))
    scores = anomaly_scores(fact_df).orderBy(F.desc("anomaly_score")).collect()
    assert len(scores) == 504
    signals = {row.pickup_datetime.second: row.main_signal for row in scores[:3]}
    assert signals == {0: "fare", 1: "duration", 2: "distance"}
    assert scores[2].anomaly_score > 3 * scores[3].anomaly_score
    assert scores[-1].anomaly_score == 0


def test_anomaly_scores_detect_outlier_in_small_sample(spark, sources_of):
    rows = [
        make_trip(NOON + timedelta(minutes=n), fare_amount=fare)
        for n, fare in enumerate([90.0, 9.0, 9.0, 9.0])
    ]
    scores_df = queries.trip_anomaly_scores(spark, sources_of(rows).location)
    assert collect_sorted_rows(
        scores_df.where("anomaly_score > 0"), "pickup_datetime", "main_signal"
    ) == [(NOON, "fare")]


def test_frequent_categories_are_encoded_regardless_of_code_magnitude(
    sources_of, monkeypatch
):
    monkeypatch.setattr(training, "MAX_CATEGORY_VALUES", 2)
    vendors = [700] * 30 + [-800] * 30 + [1, 2]
    rows = [
        make_trip(
            NOON + timedelta(seconds=second),
            vendorid=vendor,
            tip_amount=5.0 * (vendor in (700, 1)),
        )
        for second, vendor in enumerate(vendors)
    ]
    trips_df = fact_rows(sources_of(rows))
    model = TipModel()
    predictions = dict(
        model.train(trips_df, len(rows))
        .transform(trips_df)
        .select("vendor_id", model.prediction())
        .collect()
    )
    assert predictions[700] > predictions[1] == predictions[2] > predictions[-800]
