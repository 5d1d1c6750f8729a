"""Tests that models beat baselines on held-out data, avoid target leakage and handle edge cases."""

import math
import random

import pytest
from pyspark.sql import functions as F

from perilgrid.feeds import FIRMS, OPENAQ, USGS
from perilgrid.functions.times import utc
from perilgrid.jobs import analyses
from perilgrid.jobs.defaults import CUTOFF, build_views
from perilgrid.jobs.sql import statement
from perilgrid.models import confidence, forecast, magnitudes, profiles, sensor_faults
from tests.compare import assert_same_rows, connect, run_sql, sample_dir
from tests.rows import BASE_TIME, time_at, landed, values


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request):
    return sample_dir(request.param)


def assert_matches_sql_and_collect(df, sample: str, query_name: str):
    """Check all but the last column against the reference SQL and return all columns in pandas."""
    table = df.toArrow()
    with connect(sample) as conn:
        assert_same_rows(
            table.drop_columns(df.columns[-1]), run_sql(conn, statement(query_name))
        )
    return table.to_pandas()


def test_forecast_beats_persistence_baseline(spark, sample):
    forecast_pdf = assert_matches_sql_and_collect(
        analyses.forecast_pm25(spark, sample), sample, "hours_to_forecast"
    )
    assert forecast_pdf.predicted.between(0, 1e6).all()
    model_mae, baseline_mae = (
        (forecast_pdf[name] - forecast_pdf.actual).abs().mean()
        for name in ("predicted", "previous_value")
    )
    assert model_mae <= 0.95 * baseline_mae


def test_forecast_does_not_leak_target_or_future_hours(spark):
    readings_df = build_views(spark, sample_dir("sf0.01")).bronze(OPENAQ)
    is_target_or_future = F.col("reading_time") >= utc(BASE_TIME)
    perturbed_df = readings_df.withColumn(
        "value", F.when(is_target_or_future, math.inf).otherwise(F.col("value"))
    )
    forecasts = [
        forecast.forecast_next_hour(df, CUTOFF) for df in (readings_df, perturbed_df)
    ]
    assert_same_rows(
        *(
            df.where(F.col("hour_start") <= utc(BASE_TIME)).drop("actual")
            for df in forecasts
        )
    )
    assert all(map(math.isfinite, values(forecasts[1], "predicted")))


def test_corrected_magnitudes_beat_initial_estimates(spark, sample):
    quakes_pdf = assert_matches_sql_and_collect(
        analyses.predict_reviewed_magnitude(spark, sample),
        sample,
        "magnitudes_to_correct",
    )
    assert quakes_pdf.predicted_magnitude.map(math.isfinite).all()
    errors = quakes_pdf[["predicted_magnitude", "first_magnitude"]].sub(
        quakes_pdf.reviewed_magnitude, axis=0
    )
    model_mae, baseline_mae = errors.abs().mean()
    assert model_mae <= 0.8 * baseline_mae


def test_fire_confidence_classifier_beats_majority_class_baseline(spark, sample):
    fires_pdf = assert_matches_sql_and_collect(
        analyses.predict_fire_confidence(spark, sample), sample, "detections_to_grade"
    )
    assert fires_pdf.predicted_confidence.isin(confidence.CLASSES).all()
    labelled_pdf = fires_pdf[fires_pdf.confidence.isin(confidence.CLASSES)]
    baseline_accuracy = labelled_pdf.confidence.value_counts(normalize=True).max()
    assert (
        labelled_pdf.confidence == labelled_pdf.predicted_confidence
    ).mean() >= baseline_accuracy + 0.1


def test_fire_confidence_classifier_does_not_leak_labels(spark):
    fires_df = build_views(spark, sample_dir("sf0.01")).bronze(FIRMS)
    is_training = F.col("acq_date") < CUTOFF.date()
    masked_df = fires_df.withColumn(
        "confidence", F.when(is_training, F.col("confidence")).otherwise("low")
    )
    assert_same_rows(
        *(
            confidence.classify_detections(df, CUTOFF).drop("confidence")
            for df in (fires_df, masked_df)
        )
    )


def test_clusters_explain_most_profile_variance(spark, sample):
    stations_pdf = assert_matches_sql_and_collect(
        analyses.cluster_station_profiles(spark, sample), sample, "daily_profiles"
    )
    assert stations_pdf.cluster_id.between(0, 3).all()
    features = stations_pdf[list(profiles.QUARTERS)]
    residuals = features - features.groupby(stations_pdf.cluster_id).transform("mean")
    assert (residuals**2).sum().sum() <= 0.5 * (
        (features - features.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("examples", [0, 1, 3])
def test_models_predict_with_little_or_no_training_data(spark, examples):
    training_records = [
        {
            "event_id": f"old{n}",
            "event_time": time_at(days=-30),
            "acq_date": time_at(days=-30).date(),
        }
        for n in range(examples)
    ]
    reviewed_records = [
        record | {"status": "reviewed", "updated_at": time_at(hours=1)}
        for record in training_records
    ]
    quakes_df = landed(
        spark, USGS, *training_records, *reviewed_records, {"depth_km": math.inf}
    )
    assert values(
        magnitudes.correct_magnitudes(quakes_df, CUTOFF), "predicted_magnitude"
    ) == [5.0]

    fires_df = landed(
        spark,
        FIRMS,
        *training_records,
        {"brightness": None, "frp": -math.inf, "satellite": "new"},
    )
    predictions = values(
        confidence.classify_detections(fires_df, CUTOFF), "predicted_confidence"
    )
    assert predictions == ["nominal"]

    times = [
        *(time_at(days=-30, hours=n) for n in range(examples + 1)),
        time_at(),
        time_at(hours=1),
    ]
    readings_df = landed(spark, OPENAQ, *({"reading_time": time} for time in times))
    assert values(forecast.forecast_next_hour(readings_df, CUTOFF), "predicted") == [
        pytest.approx(20.0)
    ]

    profile_readings = (
        {"location_id": n, "reading_time": time_at(hours=h)}
        for n in range(examples)
        for h in (0, 6, 12, 18)
    )
    predictions = values(
        profiles.cluster_profiles(landed(spark, OPENAQ, *profile_readings)),
        "cluster_id",
    )
    assert predictions == [0] * examples


def test_flags_injected_faults_but_not_real_pollution_episode(spark):
    rng = random.Random(5)
    series = [30 * rng.lognormvariate(0, 0.2) for _ in range(300)]
    series[100:107] = [90.0, 240.0, 420.0, 510.0, 380.0, 200.0, 80.0]
    series[200:204] = [41.5] * 4
    series[20], series[50], series[70] = 1985.0, 0.0, -999.0
    readings = [
        {"reading_time": time_at(hours=hour), "value": value}
        for hour, value in enumerate(series)
    ]
    readings += [
        {"location_id": 2, "parameter": None, "value": 900.0},
        {"location_id": 3, "value": None},
    ]
    faults_df = sensor_faults.flag_sensor_faults(
        landed(spark, OPENAQ, *readings)
    ).dropna(subset="fault")
    assert values(faults_df, "reading_time", "fault", "raises_alert") == [
        (time_at(hours=20), "spike", True),
        (time_at(hours=50), "dropout", False),
        (time_at(hours=70), "impossible", False),
        *((time_at(hours=hour), "stuck", False) for hour in range(200, 204)),
    ]


def test_consecutive_faults_do_not_mask_each_other(spark):
    rng = random.Random(6)
    series = [30 * rng.lognormvariate(0, 0.2) for _ in range(300)]
    # The first spikes span midnight. The last change is a plume: an abrupt, sustained level shift.
    series[11:13], series[60:63] = [1985.0, 1985.0], [1500.0, 1900.0, 800.0]
    series[120:126] = [999.0] * 6
    series[200:212] = [400 * rng.lognormvariate(0, 0.2) for _ in range(12)]
    readings = (
        {"reading_time": time_at(hours=n), "value": value}
        for n, value in enumerate(series)
    )
    faults_df = sensor_faults.flag_sensor_faults(
        landed(spark, OPENAQ, *readings)
    ).dropna(subset="fault")
    assert values(faults_df, "reading_time", "fault") == [
        *((time_at(hours=hour), "spike") for hour in (11, 12, 60, 61, 62)),
        *((time_at(hours=hour), "stuck") for hour in range(120, 126)),
    ]


def test_fault_rate_is_low_on_sample_data(spark, sample):
    fault_count = analyses.detect_faulty_sensors(spark, sample).count()
    assert 0 < fault_count < 0.02 * build_views(spark, sample).bronze(OPENAQ).count()
