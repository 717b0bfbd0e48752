"""Occupancy statistics: mergeable sums and counts per station, hour and day type.

Statistics are stored as ``(sum, count)`` pairs, never as means, so that any
number of partial results (days, files, tasks) can be added together and the
mean taken at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_KEYS = ["stt_id", "hh", "day_type"]
STATS_SCHEMA = "stt_id STRING, hh STRING, day_type STRING, sum_prk_cnt BIGINT, total_data_cnt BIGINT"


def sum_count(df: DataFrame, keys: list[str], value: str = "lst_prk_cnt",
              sum_name: str = "sum_prk_cnt", count_name: str = "total_data_cnt") -> DataFrame:
    """Sum and count the non-null ``value`` per key; an all-null group gives (0, 0)."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0)).cast("long").alias(sum_name),
        F.count(value).alias(count_name))


def merge_additive(old: DataFrame, delta: DataFrame, keys: list[str],
                   measures: list[str]) -> DataFrame:
    """Add measures of two relations per key; a missing row or null measure counts 0.

    Written as a union followed by one grouped sum: a single shuffle with
    map-side combining, where a full outer join would shuffle both sides and
    then still need the additions.  The result is independent of merge order.
    """
    cols = keys + measures
    both = old.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(
        *[F.sum(F.coalesce(F.col(m).cast("long"), F.lit(0))).cast("long").alias(m) for m in measures])


def safe_mean(total: Column, count: Column) -> Column:
    """``total / count`` as DOUBLE, null when the count is 0 or null."""
    return F.try_divide(total.cast("double"), count.cast("double"))
