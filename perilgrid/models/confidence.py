"""Predict fire detection confidence from measurements where the feed's confidence is unusable."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.numbers import or_zero
from perilgrid.functions.times import utc
from perilgrid.scratch import materialize

CLASSES = ("low", "nominal", "high")

# Measurements outside these ranges, in K and MW, are treated as missing.
PLAUSIBLE_BRIGHTNESS = (200, 1000)
PLAUSIBLE_POWER = (0, 100_000)

_TYPICAL_BRIGHTNESS = 330
_CATEGORY_BUCKETS = 32


def _with_features(detections: DataFrame) -> DataFrame:
    """Add ``features``, using only each row's brightness, power, day/night flag and satellite."""
    brightness = F.col("brightness")
    power = F.col("frp")
    centred_brightness = F.when(
        brightness.between(*PLAUSIBLE_BRIGHTNESS), brightness - _TYPICAL_BRIGHTNESS
    )
    log_power = F.when(power.between(*PLAUSIBLE_POWER), F.log1p(power))
    numeric_features = {
        "_heat": or_zero(centred_brightness),
        "_no_heat": centred_brightness.isNull(),
        "_log_power": or_zero(log_power),
        "_no_power": log_power.isNull(),
    }
    # Feature hashing needs no vocabulary, so satellites unseen in training don't cause errors.
    hasher = FeatureHasher(
        inputCols=["daynight", "satellite"],
        outputCol="_categories",
        numFeatures=_CATEGORY_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "_categories"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(detections.withColumns(numeric_features))
    )


def classify_detections(detections: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled bronze detections before ``train_before``, and classify all other rows."""
    classes = F.lit(list(CLASSES))
    input_columns = [
        "event_id",
        "confidence",
        "acq_date",
        "brightness",
        "frp",
        "daynight",
        "satellite",
    ]
    features_df = _with_features(materialize(detections.select(*input_columns)))
    is_training = F.col("confidence").isin(*CLASSES) & (
        F.col("acq_date") < utc(train_before).cast("date")
    )
    label = F.array_position(classes, F.col("confidence")) - 1
    training_df = features_df.filter(is_training).select(
        "features", label.alias("label")
    )
    scoring_df = features_df.filter(~is_training.eqNullSafe(True))
    if training_df.isEmpty():
        predicted = F.lit("nominal")
    else:
        model = LogisticRegression(
            family="multinomial", regParam=1e-4, maxIter=40, tol=1e-4
        )
        scoring_df = model.fit(training_df).transform(scoring_df)
        predicted = classes[F.col("prediction").cast("int")]
    return scoring_df.select(
        "event_id", "confidence", predicted.alias("predicted_confidence")
    )
