"""User segmentation by friend list size, reciprocity, age and average friend age."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.network import Network
from kithgraph.operators.profiles import known_ages
from kithgraph.plans.scratch import stage

SEGMENT_FEATURES = ("log_lists_count", "returned_share", "age", "avg_friend_age")


def segment_features(network: Network, profiles: DataFrame, as_of: date) -> DataFrame:
    """Compute `SEGMENT_FEATURES` for each user of known age who lists at least one friend of known age."""
    ages = known_ages(profiles, as_of)
    list_stats = (
        network.hubs.attach(network.links, ages, "friend_id", how="left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("lists_count"),
            F.avg(F.col("returned").cast("int")).alias("returned_share"),
            F.avg("age").alias("avg_friend_age"),
        )
    )
    return (
        list_stats.dropna()
        .join(ages, "user_id")
        .withColumn("log_lists_count", F.log("lists_count"))
    )


def user_segments(
    network: Network,
    profiles: DataFrame,
    as_of: date,
    model_path: str,
    num_segments: int = 8,
    num_runs: int = 2,
) -> DataFrame:
    """Assign each user a ``segment`` by k-means on standardized features, keeping the best of ``num_runs`` fits.

    The scaler and cluster centers are saved as an MLlib pipeline that takes the output of `segment_features`.
    """
    users = stage(segment_features(network, profiles, as_of))
    output_cols = ["user_id", "lists_count", "returned_share", "age", "avg_friend_age"]
    if not users.count:
        return users.rows.select(*output_cols, F.lit(0).alias("segment"))

    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="unscaled")
    unscaled = assembler.transform(users.rows)
    scaler = StandardScaler(
        inputCol="unscaled", outputCol="features", withMean=True
    ).fit(unscaled)
    scaled = scaler.transform(unscaled)
    # The default block solver fails when there are fewer distinct users than segments.
    kmeans = KMeans(k=num_segments, tol=0.01, solver="row", predictionCol="segment")
    fits = [kmeans.setSeed(seed).fit(scaled) for seed in range(num_runs)]
    model = PipelineModel(
        [assembler, scaler, min(fits, key=lambda fit: fit.summary.trainingCost)]
    )
    model.save(model_path)
    return model.transform(users.rows).select(*output_cols, "segment")
