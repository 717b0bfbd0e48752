"""General relational helpers: latest row per key, dense global ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import materialize


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, nulls losing at every level.

    ``max`` over a struct led by the ordering columns is a mergeable
    aggregate, so many rows of one key are reduced inside each task before
    the shuffle.  Spark orders null below any value, so a null only wins when
    every candidate is null.
    """
    others = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + others])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + others])


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without gathering them into one task.

    The rows are range-partitioned on the sort key (Spark samples the key to
    balance the ranges), checkpointed so that both uses below see the same
    partitioning, numbered within each range, and offset by the sizes of all
    earlier ranges, taken from a table with one row per range.  ``order`` must
    break all ties for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)))
    return (local.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_offset", "_local"))


def latest_within(rows: DataFrame, events: DataFrame, key: str, at: str, event_time: str, value: str,
                  max_age_seconds: int) -> DataFrame:
    """Add ``value`` of the latest event at or before each row's time and at most so old; null if none.

    Time is cut into buckets as long as the greatest age, so the event lies in the row's
    bucket or the one before.  Rows and events meet only there, on equal keys and buckets.
    ``rows`` must not repeat.
    """
    bucket = lambda c: F.floor(F.unix_seconds(c) / max_age_seconds)
    places = rows.withColumn("_bucket", F.explode(F.array(bucket(at), bucket(at) - 1)))
    known = events.where(F.col(value).isNotNull()).select(
        key, bucket(event_time).alias("_bucket"), F.col(event_time).alias("_time"), F.col(value).alias("_value"))
    age = F.unix_micros(at) - F.unix_micros("_time")
    found = F.when(age.between(0, max_age_seconds * 1_000_000), F.struct("_time", "_value"))
    return (places.join(known, [key, "_bucket"], "left").groupBy(*rows.columns)
            .agg(F.max(found)["_value"].alias(value)))
