"""Feed segments: runs of poll times with no silence longer than the gap limit.

The feed has one clock for all stations.  When it goes silent for more than
``max_gap_seconds`` (600 s by default; exactly 600 s is not a gap), all station
state is discarded, and the first poll time after the silence (the *seed*)
only sets state again.

Numbering segments is a prefix scan over the distinct poll times.  It is done in
two levels so that no task ever sorts all poll times: times are cut into
buckets (one day by default); each bucket is scanned on its own, and a table of
one row per bucket carries the running segment count across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.joins import broadcast_if_small
from dockflow.operators.snapshots import decode_keys
from dockflow.session import materialize

MAX_GAP_SECONDS = 600
BUCKET_SECONDS = 86400


def poll_times(feed: DataFrame) -> DataFrame:
    """Distinct poll times of valid readings, read from the message keys alone.

    A record yields a valid reading exactly when it has a station and a
    parseable time, and deduplication never removes a time, so the keys suffice.
    """
    keys = decode_keys(feed.select("msg_key"))
    ok = F.col("stt_id").isNotNull() & F.col("crt_ts").isNotNull()
    # Validity is aggregated and checked per time, not filtered per row, so the
    # key decoding stays after any repartition that spreads the scan.
    return (keys.groupBy(F.col("crt_ts").alias("crt_dttm")).agg(F.max(ok).alias("_ok"))
            .where(F.col("_ok")).select("crt_dttm"))


def segment_times(times: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Number the segments of distinct poll times.

    Returns ``crt_dttm, segment_no, is_seed, prev_time, time_index`` with one
    row per distinct time; ``segment_no`` starts at 1 and has no holes, and
    ``time_index`` is the time's 1-based rank among all poll times.  The times are used
    twice and are few next to the records that they come from, so they are stored first.
    """
    t = (materialize(times.select("crt_dttm"))
         .withColumn("_secs", F.unix_seconds("crt_dttm"))
         .withColumn("_bucket", F.floor(F.col("_secs") / bucket_seconds)))
    in_bucket = Window.partitionBy("_bucket").orderBy("_secs")
    t = t.withColumn("_prev_in", F.lag("_secs").over(in_bucket))
    inner_gap = (F.col("_secs") - F.col("_prev_in")) > max_gap_seconds

    per_bucket = t.groupBy("_bucket").agg(
        F.min("_secs").alias("_first"), F.max("_secs").alias("_last"),
        F.sum(F.when(inner_gap, 1).otherwise(0)).alias("_inner_starts"),
        F.count(F.lit(1)).alias("_times"))
    # One row per bucket that has polls: its size is the time span in buckets.
    across = Window.orderBy("_bucket")
    per_bucket = (per_bucket
                  .withColumn("_prev_last", F.lag("_last").over(across))
                  .withColumn("_first_starts",
                              F.col("_prev_last").isNull()
                              | ((F.col("_first") - F.col("_prev_last")) > max_gap_seconds))
                  .withColumn("_starts", F.col("_inner_starts") + F.col("_first_starts").cast("long"))
                  .withColumn("_starts_before", F.coalesce(
                      F.sum("_starts").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)))
                  .withColumn("_times_before", F.coalesce(
                      F.sum("_times").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)))
                  .select("_bucket", "_prev_last", "_first_starts", "_starts_before", "_times_before"))

    joined = t.join(per_bucket, "_bucket")
    is_seed = F.when(F.col("_prev_in").isNull(), F.col("_first_starts")).otherwise(inner_gap)
    prev_secs = F.coalesce(F.col("_prev_in"), F.col("_prev_last"))
    running = F.sum(F.col("_is_seed").cast("long")).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    return (joined.withColumn("_is_seed", is_seed)
            .withColumn("segment_no", (F.col("_starts_before") + running).cast("int"))
            .withColumn("time_index", F.col("_times_before") + F.row_number().over(in_bucket))
            .select("crt_dttm", "segment_no", F.col("_is_seed").alias("is_seed"),
                    F.timestamp_seconds(prev_secs).alias("prev_time"), "time_index"))


def merge_spans(spans: DataFrame, times: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Segments after more poll times have come in, as ``seg_start`` and ``seg_end``.

    ``spans`` has one row per segment known so far, and ``times`` the new ``crt_dttm``.  A new
    time can open a segment, lengthen one at either end, or close the gap between two; it
    never splits one.  Both inputs are small: one row per segment, and one per poll time of a
    delivery.
    """
    known = spans.select("seg_start", "seg_end")
    new = times.select(F.col("crt_dttm").alias("seg_start"), F.col("crt_dttm").alias("seg_end"))
    ordered = Window.orderBy("seg_start", "seg_end")
    silence = F.unix_seconds("seg_start") - F.unix_seconds(F.max("seg_end").over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.coalesce(silence > max_gap_seconds, F.lit(True)).cast("int")
    numbered = known.unionByName(new).withColumn("_starts", starts).withColumn(
        "_segment", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_segment").agg(
        F.min("seg_start").alias("seg_start"), F.max("seg_end").alias("seg_end")).drop("_segment")


def attach_spans(readings: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the columns of each reading's segment, and ``is_seed``, from segments given as spans.

    Distinct poll times are matched to their segment first; they are few next to the readings.
    """
    times = readings.select(F.col("crt_dttm").alias("_time")).distinct()
    placed = times.join(broadcast_if_small(spans), F.col("_time").between(F.col("seg_start"), F.col("seg_end"))).withColumn(
        "is_seed", F.col("_time") == F.col("seg_start"))
    return readings.join(broadcast_if_small(placed), F.col("crt_dttm") == F.col("_time")).drop("_time")


def segments_summary(seg_times: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """One row per segment: start (the seed), end, and distinct time count.

    With ``readings`` (already carrying ``segment_no``) the reading and station
    counts are added.
    """
    base = seg_times.groupBy("segment_no").agg(
        F.min("crt_dttm").alias("seg_start"), F.max("crt_dttm").alias("seg_end"),
        F.count(F.lit(1)).alias("snapshot_count"))
    if readings is None:
        return base
    counts = readings.groupBy("segment_no").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.countDistinct("stt_id").alias("station_count"))
    return (base.join(counts, "segment_no", "left")
            .select("segment_no", "seg_start", "seg_end", "snapshot_count",
                    F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
                    F.coalesce("station_count", F.lit(0)).alias("station_count")))


def outages(seg_times: DataFrame) -> DataFrame:
    """Silences longer than the gap limit: the seeds that follow an earlier time."""
    return (seg_times.where(F.col("is_seed") & F.col("prev_time").isNotNull())
            .select(F.col("prev_time").alias("gap_start"), F.col("crt_dttm").alias("gap_end"),
                    (F.unix_seconds("crt_dttm") - F.unix_seconds("prev_time")).alias("gap_seconds")))


def materialize_segments(seg_times: DataFrame) -> DataFrame:
    """Write the segment table to the shared checkpoint folder and cut its lineage.

    The table has one row per poll time, so it is small next to the readings;
    materialising it once lets it be counted and then broadcast to the joins.
    """
    return materialize(seg_times)


def attach_segments(readings: DataFrame, seg_times: DataFrame,
                    columns: tuple[str, ...] = ("segment_no", "is_seed"),
                    max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add segment columns (``segment_no`` and ``is_seed`` by default) by poll time.

    The segment table is broadcast when its row count is within the bound and
    joined by shuffle otherwise.
    """
    seg = broadcast_if_small(
        seg_times.select(F.col("crt_dttm").alias("_seg_t"), *columns), max_broadcast_rows)
    return readings.join(seg, readings["crt_dttm"] == seg["_seg_t"]).drop("_seg_t")
