"""Level-to-flow conversion: stock readings become rentals and returns.

For each valid reading, the station's previous count is its last non-null count
at an earlier poll time of the same segment.  A fall in stock is a rental, a
rise a return; these are net changes between polls.  Seed readings (the first
poll time of a segment) only set state and produce no flow row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.timekeys import utc_hh, utc_ymd

FLOW_COLUMNS = ["stt_id", "stt_nm", "rent_cnt", "return_cnt", "lst_prk_cnt", "stt_lttd",
                "stt_lgtd", "crt_dttm", "ymd", "hh"]

FLOW_SCHEMA = ("stt_id STRING, stt_nm STRING, rent_cnt INT, return_cnt INT, lst_prk_cnt INT, "
               "stt_lttd STRING, stt_lgtd STRING, crt_dttm TIMESTAMP, ymd STRING, hh STRING")


def with_last_known_count(readings: DataFrame, count_col: str = "tot_prk_cnt",
                          out_col: str = "prev_prk_cnt", segment_col: str = "segment_no") -> DataFrame:
    """Attach the last non-null count of the same station earlier in the segment.

    A window partitioned by station and segment: after deduplication a station
    has at most one reading per poll time, so each window group is bounded by
    the number of polls in a segment, however hot the station's raw feed is.
    The rows are hashed on the station alone, which also satisfies the window;
    reports grouped by station and other keys then aggregate in place without
    another shuffle.
    """
    w = (Window.partitionBy("stt_id", segment_col).orderBy("crt_dttm")
         .rowsBetween(Window.unboundedPreceding, -1))
    return readings.repartition("stt_id").withColumn(out_col, F.last(count_col, ignorenulls=True).over(w))


def level_to_flows(df: DataFrame, prev_col: str = "prev_prk_cnt",
                   count_col: str = "tot_prk_cnt") -> DataFrame:
    """``rent_cnt = max(prev - cur, 0)``, ``return_cnt = max(cur - prev, 0)``.

    Either side null gives zeros, so a station new to the segment, or a reading
    without a count, produces a row of zeros.  The difference is taken in 64
    bits so extreme counts cannot overflow.
    """
    diff = F.coalesce(F.col(prev_col).cast("long") - F.col(count_col).cast("long"), F.lit(0))
    return (df.withColumn("rent_cnt", F.greatest(diff, F.lit(0)).try_cast("int"))
              .withColumn("return_cnt", F.greatest(-diff, F.lit(0)).try_cast("int")))


def flows_from_segmented(readings: DataFrame) -> DataFrame:
    """Flow rows from readings that carry ``segment_no`` and ``is_seed``."""
    with_prev = with_last_known_count(readings)
    flows = level_to_flows(with_prev.where(~F.col("is_seed")))
    return flows.select(
        "stt_id", "stt_nm", "rent_cnt", "return_cnt",
        F.col("tot_prk_cnt").alias("lst_prk_cnt"), "stt_lttd", "stt_lgtd", "crt_dttm",
        utc_ymd(F.col("crt_dttm")).alias("ymd"), utc_hh(F.col("crt_dttm")).alias("hh"))
