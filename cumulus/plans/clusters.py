"""Climate types: locations grouped by their mean temperature, humidity and wind.

Features are per-location means of valid staged readings, standardised so no
unit dominates, and clustered with k-means (Spark ML, distributed Lloyd
iterations with k-means|| initialisation). Locations missing a feature keep
a row with a NULL cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions import in_range
from cumulus.plans.warehouse import staged_archive
from cumulus.session import stored

FEATURES = ("mean_temp", "mean_humidity", "mean_wind_speed")


def location_climate(staged: DataFrame) -> DataFrame:
    return staged.groupBy("location_key").agg(
        F.avg(F.when(in_range(F.col("temp"), -50.0, 60.0), F.col("temp"))).alias("mean_temp"),
        F.avg(F.when(in_range(F.col("humidity"), 0, 100), F.col("humidity"))).alias("mean_humidity"),
        F.avg(F.when(in_range(F.col("wind_speed"), 0.0, 150.0), F.col("wind_speed"))).alias("mean_wind_speed"),
        F.count(F.lit(1)).alias("readings"),
    )


def cluster_climates(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    complete = features.dropna(subset=list(FEATURES))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(complete)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(scaled)
    labelled = model.transform(scaled).select("location_key", F.col("cluster").cast("int"))
    return features.join(labelled, "location_key", "left").select(
        "location_key", "cluster", *FEATURES, "readings"
    )


def climate_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Each location with its climate cluster and the features it was clustered on."""
    features = stored(spark, location_climate(staged_archive(spark, data_dir)), "climate-features")
    return cluster_climates(features, k=k)
