"""Groups of stations whose bikes are rented at the same hours."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.plans.stats import hourly_demand_profile
from dockflow.session import materialize

GROUPS = 4
# k-means ends in a local optimum, so the best of this many starts is taken; some of them run side by side.
STARTS, AT_ONCE = 40, 8
HOURS_OF_BOTH_DAY_TYPES = 48


def rental_profiles(demand: DataFrame) -> DataFrame:
    """Per station, the share of its rentals in each hour of weekdays and of days off; stations without rentals are left out.

    Shares are rounded to 12 digits, so that equal habits give equal profiles.
    """
    slot = F.col("hh").cast("int") + F.when(F.col("day_type") == "WEEKDAY", 0).otherwise(24)
    by_slot = demand.groupBy("stt_id").agg(
        F.map_from_entries(F.collect_list(F.struct(slot, "avg_rent_cnt"))).alias("rentals"), F.sum("avg_rent_cnt").alias("total"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(HOURS_OF_BOTH_DAY_TYPES - 1)),
                         lambda i: F.round(F.coalesce(F.col("rentals")[i], F.lit(0.0)) / F.col("total"), 12))
    return by_slot.where("total > 0").select("stt_id", shares.alias("profile"))


def best_clustering(distinct: DataFrame, groups: int) -> KMeansModel:
    """The clustering with the fewest empty groups and then the least sum of squares.

    Starts from random profiles and from profiles far apart take turns, since either may suit the data.
    """
    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        fitted = KMeans(k=groups, seed=seed, weightCol="weight", maxIter=100, tol=1e-6,
                        initMode="random" if seed % 2 else "k-means||").fit(distinct)
        return groups - sum(size > 0 for size in fitted.summary.clusterSizes), fitted.summary.trainingCost, seed, fitted

    with ThreadPool(AT_ONCE) as pool:
        return min(pool.map(inheritable_thread_target(distinct.sparkSession)(fit), range(STARTS)), key=lambda f: f[:3])[3]


def assign_groups(profiles: DataFrame, groups: int) -> DataFrame:
    """Add ``cluster`` to stations: equal values for stations of one group.

    Equal profiles are clustered once, with their number as weight.  With no more distinct
    profiles than groups, each is its own group.
    """
    distinct = materialize(profiles.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("weight"))
                           .withColumn("features", array_to_vector("profile")))
    if distinct.count() <= groups:
        return profiles.withColumn("cluster", F.col("profile"))
    distinct.persist()
    try:
        best = best_clustering(distinct, groups)
        placed = materialize(best.transform(distinct).select("profile", F.col("prediction").alias("cluster")))
    finally:
        distinct.unpersist()
    return profiles.join(placed, "profile")


def usage_groups(demand: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Number the groups by falling size and give each station's distance from its group's mean profile."""
    placed = materialize(assign_groups(materialize(rental_profiles(demand)), groups))
    means = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("stations"),
                                          vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean"))
    # One row for each group, so the window and the broadcast are small.
    numbered = means.withColumn("group_no", F.row_number().over(Window.orderBy(F.desc("stations"), "cluster")))
    squares = F.aggregate(F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    return placed.join(F.broadcast(numbered), "cluster").select("stt_id", "group_no", F.sqrt(squares).alias("distance"))


def station_usage_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell commuter, home and leisure stations apart by the hours of their rentals."""
    return usage_groups(hourly_demand_profile(spark, tables_dir))
