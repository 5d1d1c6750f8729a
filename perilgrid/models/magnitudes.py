"""Predict how a seismologist's review will correct an automatic magnitude."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import USGS
from perilgrid.functions.numbers import or_zero
from perilgrid.functions.severity import PLAUSIBLE_MAGNITUDE_RANGE
from perilgrid.functions.times import utc
from perilgrid.models.linear import fit_linear
from perilgrid.plans.bronze import valid_versions, version_columns
from perilgrid.scratch import materialize

# Larger corrections reflect retracted errors rather than bias, so they are excluded from training.
MAX_CORRECTION = 1.5

# Depths outside this range, in km, are treated as missing.
PLAUSIBLE_DEPTHS = (-10, 800)


def pair_first_and_reviewed(landed: DataFrame) -> DataFrame:
    """Return each landed earthquake's first automatic report and latest reviewed magnitude."""
    valid_reports = (
        valid_versions(USGS, landed)
        .dropna(subset=["event_time", "updated_at"])
        .filter(F.col("magnitude").between(*PLAUSIBLE_MAGNITUDE_RANGE))
    )
    report = F.struct(
        *version_columns(USGS, landed.columns), "event_time", "magnitude", "depth_km"
    )
    status = F.col("status")
    return (
        valid_reports.groupBy("event_id")
        .agg(
            F.min(F.when(status == "automatic", report)).alias("first"),
            F.max(F.when(status == "reviewed", report)).alias("reviewed"),
        )
        .dropna(subset="first")
        .select(
            "event_id",
            "first.event_time",
            "first.depth_km",
            F.col("first.magnitude").alias("first_magnitude"),
            F.col("reviewed.magnitude").alias("reviewed_magnitude"),
        )
    )


def correct_magnitudes(landed: DataFrame, train_before: datetime) -> DataFrame:
    """Fit the correction on magnitude and depth of earlier quakes, and apply it to later ones."""
    quakes = materialize(pair_first_and_reviewed(landed))
    first_magnitude = F.col("first_magnitude")
    depth = F.col("depth_km")
    depth = F.when(depth.between(*PLAUSIBLE_DEPTHS), depth)
    correction = F.col("reviewed_magnitude") - first_magnitude
    is_training = F.col("event_time") < utc(train_before)
    predicted_correction = fit_linear(
        quakes.filter(is_training & (F.abs(correction) <= MAX_CORRECTION)),
        inputs=[first_magnitude, or_zero(depth), depth.isNull().cast("double")],
        target=correction,
    )
    return quakes.filter(~is_training).select(
        "event_id",
        first_magnitude,
        "reviewed_magnitude",
        (first_magnitude + predicted_correction).alias("predicted_magnitude"),
    )
