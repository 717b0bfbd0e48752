"""Station snapshots: decoding, first-arrival deduplication and set-aside records.

A raw record is one broker message whose JSON key names a station and a poll
time and whose JSON value carries the station's name, racks, parked bikes and
coordinates.  A *valid reading* is the first-arriving record for a station and
poll time; everything else is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.decode import json_object_fields, parse_local_time, strict_int, utf8_text

KEY_FIELDS = ["STT_ID", "CRT_DTTM"]
VALUE_FIELDS = ["STT_NM", "TOT_RACK_CNT", "TOT_PRK_CNT", "STT_LTTD", "STT_LGTD"]

# Arrival order of a broker record: broker time, then partition and offset.
ARRIVAL = ["msg_ts", "msg_partition", "msg_offset"]

DECODED_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "stt_id", "crt_dttm", "crt_ts",
                   "stt_nm", "tot_rack_cnt", "tot_prk_cnt", "stt_lttd", "stt_lgtd"]

READING_COLUMNS = ["stt_id", "crt_dttm", "stt_nm", "tot_rack_cnt", "tot_prk_cnt", "stt_lttd",
                   "stt_lgtd", "msg_ts", "msg_partition", "msg_offset"]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per broker record ``(msg_partition, msg_offset)``.

    A record stored twice verbatim is the same record; any copy may stand for
    it.  ``dropDuplicates`` on the record coordinates aggregates map-side first.
    """
    return feed.dropDuplicates(["msg_partition", "msg_offset"])


def decode_keys(feed: DataFrame) -> DataFrame:
    """Decode only the message key: station id, poll text and parsed poll time.

    Reading just the key column keeps scans that need only stations and times
    (poll times, segments) away from the much larger value payload.
    """
    key = json_object_fields(utf8_text("msg_key"), KEY_FIELDS)
    return (feed.withColumn("_k", key)
            .withColumn("stt_id", F.col("_k.STT_ID"))
            .withColumn("crt_dttm", F.col("_k.CRT_DTTM"))
            .withColumn("crt_ts", parse_local_time(F.col("crt_dttm")))
            .drop("_k"))


def decode_snapshots(feed: DataFrame) -> DataFrame:
    """Decode every record's key and value into typed reading columns.

    Text fields are copied unchanged; counts become INT only when they are whole
    numbers (a JSON integer or digit text); the poll time is parsed strictly.
    """
    value = json_object_fields(utf8_text("msg_value"), VALUE_FIELDS)
    return (decode_keys(feed)
            .withColumn("_v", value)
            .select(
                "msg_partition", "msg_offset", "msg_ts", "stt_id", "crt_dttm", "crt_ts",
                F.col("_v.STT_NM").alias("stt_nm"),
                strict_int(F.col("_v.TOT_RACK_CNT")).alias("tot_rack_cnt"),
                strict_int(F.col("_v.TOT_PRK_CNT")).alias("tot_prk_cnt"),
                F.col("_v.STT_LTTD").alias("stt_lttd"),
                F.col("_v.STT_LGTD").alias("stt_lgtd"),
            ))


def first_arrivals(decoded: DataFrame, keys: list[str], carry: list[str],
                   valid: Column | None = None) -> DataFrame:
    """Per key, the row that arrived first, with its ``carry`` columns.

    Expressed as ``min`` over a struct led by the arrival order, so Spark runs a
    partial aggregate before the shuffle: many copies of one hot key collapse
    inside each map task instead of piling into one reducer.

    ``valid`` marks usable rows.  It is aggregated and checked after grouping
    (a key holds valid rows only when the key columns themselves are valid),
    rather than applied as a row filter, so the optimizer cannot move the
    decoding it depends on below a repartition that spreads the scan.
    """
    payload = [c for c in carry if c not in keys and c not in ARRIVAL]
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL + payload])).alias("_first")
    aggs = [first] + ([F.max(valid).alias("_valid")] if valid is not None else [])
    agg = decoded.groupBy(*keys).agg(*aggs)
    if valid is not None:
        agg = agg.where(F.col("_valid"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in ARRIVAL + payload])


def valid_readings(decoded: DataFrame) -> DataFrame:
    """One reading per station and parsed poll time: the first to arrive.

    Records without a station or a parseable time are dropped.  ``crt_dttm`` in
    the result is the parsed poll time.
    """
    usable = decoded.drop("crt_dttm").withColumnRenamed("crt_ts", "crt_dttm")
    ok = F.col("stt_id").isNotNull() & F.col("crt_dttm").isNotNull()
    firsts = first_arrivals(usable, ["stt_id", "crt_dttm"], READING_COLUMNS, valid=ok)
    return firsts.select(*READING_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Records the flow jobs set aside, each with the first reason that holds.

    Reasons, in order: ``no_station`` (no station id, including an unreadable
    key), ``bad_time`` (the poll time does not parse), ``repeat`` (another
    record for the same station and time arrived first).  Valid readings and
    these rows together cover every distinct record exactly once.
    """
    records = distinct_records(feed)
    keyed = decode_keys(records)
    ok = F.col("stt_id").isNotNull() & F.col("crt_ts").isNotNull()
    winners = (first_arrivals(keyed, ["stt_id", "crt_ts"], [], valid=ok)
               .select(F.col("msg_partition").alias("_wp"), F.col("msg_offset").alias("_wo"),
                       F.lit(True).alias("_winner")))
    tagged = keyed.join(winners, (keyed["msg_partition"] == winners["_wp"])
                        & (keyed["msg_offset"] == winners["_wo"]), "left")
    reason = (F.when(F.col("stt_id").isNull(), F.lit("no_station"))
              .when(F.col("crt_ts").isNull(), F.lit("bad_time"))
              .when(F.col("_winner").isNull(), F.lit("repeat")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "msg_ts", "reason",
                    utf8_text("msg_key").alias("raw_key"), utf8_text("msg_value").alias("raw_value")))


def late_readings(readings: DataFrame) -> DataFrame:
    """Valid readings that arrive after a same-or-newer reading of their station.

    ``newest_before`` is the latest poll time among the station's readings that
    arrived earlier.  The window is per station over its valid readings, whose
    number is bounded by the number of polls, not by how often copies repeat.
    """
    w = (Window.partitionBy("stt_id").orderBy(*ARRIVAL)
         .rowsBetween(Window.unboundedPreceding, -1))
    newest = F.max("crt_dttm").over(w)
    return (readings.withColumn("newest_before", newest)
            .where(F.col("newest_before") >= F.col("crt_dttm"))
            .select("stt_id", "crt_dttm", "msg_ts", "msg_partition", "msg_offset", "newest_before"))


def drop_late(readings: DataFrame) -> DataFrame:
    """Valid readings that are not late: per station, arrival order is poll order."""
    w = (Window.partitionBy("stt_id").orderBy(*ARRIVAL)
         .rowsBetween(Window.unboundedPreceding, -1))
    newest = F.max("crt_dttm").over(w)
    return (readings.withColumn("_newest_before", newest)
            .where(F.col("_newest_before").isNull() | (F.col("_newest_before") < F.col("crt_dttm")))
            .drop("_newest_before"))
