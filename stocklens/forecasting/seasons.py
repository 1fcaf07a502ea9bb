"""Group products by the shape of their yearly demand."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    get,
    least,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from stocklens.functions.series import row_mean
from stocklens.session import run_together
from stocklens.sources.workspace import checkpointed

MONTHS = range(1, 13)
PROFILES_PER_TASK = 500_000
MIN_TASKS = 2
# K-means stops at a local optimum, so it is started this often and the tightest result is kept.
KMEANS_RESTARTS = 4


def build_seasonal_profiles(totals: DataFrame) -> DataFrame:
    """Per product with demand all year round, each month's mean demand relative to the year's."""
    units = col("total_consumption")
    month_num = F.month("month")
    means = [
        avg(when(month_num == month, units)).alias(f"mean_{month}") for month in MONTHS
    ]
    by_month = [col(f"mean_{month}") for month in MONTHS]
    year = array(by_month)
    yearly_mean = row_mean(by_month)
    return (
        totals.groupBy("product_id")
        .agg(*means)
        .where(yearly_mean.isNotNull() & (least(*by_month) > 0))
        .select(
            "product_id",
            array_position(year, array_max(year)).cast("int").alias("peak_month"),
            transform(year, lambda mean: mean / yearly_mean).alias("profile"),
        )
    )


def _with_cluster(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add the k-means ``cluster`` of each profile.

    The seeding draws rows by their position. Training therefore sees the profiles in a layout that
    depends on their number alone, so that a rerun on any cluster finds the same groups.
    """
    n_profiles, differ = profiles.agg(
        count("*"), F.min("profile") < F.max("profile")
    ).first()
    if not differ:
        return profiles.withColumn("cluster", lit(0))
    tasks = max(MIN_TASKS, math.ceil(n_profiles / PROFILES_PER_TASK))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    laid_out = vectors.repartition(tasks, "product_id").sortWithinPartitions(
        "product_id"
    )
    training = checkpointed(laid_out)
    fits = [
        partial(KMeans(k=k, seed=seed + start, maxIter=50).fit, training)
        for start in range(KMEANS_RESTARTS)
    ]
    models = run_together(profiles.sparkSession, *fits)
    tightest = min(
        models, key=lambda model: round(model.summary.trainingCost / n_profiles, 9)
    )
    return tightest.transform(vectors).withColumnRenamed("prediction", "cluster")


def cluster_profiles(profiles: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Put :func:`seasonal_profiles` into ``k`` groups, with the distance from the group's mean."""
    clustered = _with_cluster(checkpointed(profiles), k, seed)
    centre = array(*(avg(get("profile", month - 1)) for month in MONTHS))
    k_centres = clustered.groupBy("cluster").agg(centre.alias("centre"))
    squares = zip_with(
        "profile", "centre", lambda own, mean: (own - mean) * (own - mean)
    )
    distance = sqrt(
        aggregate(squares, lit(0.0), lambda so_far, square: so_far + square)
    )
    return clustered.join(broadcast(k_centres), "cluster").select(
        "product_id", "peak_month", "cluster", distance.alias("distance")
    )
