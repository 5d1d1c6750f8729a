"""Cluster air quality stations by their daily pollution profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.analytics.air import filter_pm25_readings
from perilgrid.scratch import materialize

# Column name and start hour of each quarter of the UTC day.
QUARTERS = {"profile_00": 0, "profile_06": 6, "profile_12": 12, "profile_18": 18}


def daily_profiles(air: DataFrame) -> DataFrame:
    """Return each station's mean PM2.5 per quarter day, normalised by the average of the four."""
    hour = F.hour("reading_time")
    means = (
        filter_pm25_readings(air)
        .groupBy("location_id")
        .agg(
            *(
                F.avg(
                    F.when(hour.between(start_hour, start_hour + 5), F.col("value"))
                ).alias(name)
                for name, start_hour in QUARTERS.items()
            )
        )
    )
    average = sum(map(F.col, QUARTERS)) / len(QUARTERS)
    return means.filter(average > 0).withColumns(
        {name: F.col(name) / average for name in QUARTERS}
    )


def cluster_profiles(air: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Return the daily profiles with a ``cluster_id`` assigned by k-means."""
    # An infinite reading makes its quarter NaN; impute it as if that quarter had all the pollution.
    features = (F.nanvl(name, F.lit(float(len(QUARTERS)))) for name in QUARTERS)
    profiles = materialize(daily_profiles(air).sortWithinPartitions("location_id"))
    if profiles.select(*QUARTERS).distinct().limit(2).count() < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*features)))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
