"""Feed quality jobs: decoding, deduplication, set-aside records and feed profiles.

These answer "what arrived, and what could we use?" before any flow is
computed.  All of them read the raw snapshot feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.decode import json_value, utf8_text
from dockflow.functions.timekeys import elapsed_seconds_exact, utc_hour_floor
from dockflow.operators import snapshots as snap_ops
from dockflow.plans import model
from dockflow.plans.model import READINGS_SQL_CTES, RECORDS_SQL_CTES


def decoded_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw record decoded into typed reading columns."""
    return model.decoded(spark, tables_dir).select(*snap_ops.DECODED_COLUMNS)


DECODED_SNAPSHOTS_SQL = "WITH " + RECORDS_SQL_CTES + """
SELECT msg_partition, msg_offset, msg_ts, stt_id, crt_dttm, crt_ts, stt_nm, tot_rack_cnt,
       tot_prk_cnt, stt_lttd, stt_lgtd FROM decoded"""


def snapshot_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid reading per station and poll time: the first record to arrive."""
    return model.readings(spark, tables_dir)


SNAPSHOT_DEDUPE_SQL = "WITH " + READINGS_SQL_CTES + "\nSELECT * FROM readings"


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records set aside by the flow jobs, with the reason for each."""
    return snap_ops.quarantine(model.feed(spark, tables_dir))


FEED_QUARANTINE_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT d.msg_partition, d.msg_offset, d.msg_ts,
       CASE WHEN d.stt_id IS NULL THEN 'no_station'
            WHEN d.crt_ts IS NULL THEN 'bad_time' ELSE 'repeat' END AS reason,
       try(decode(d.msg_key)) AS raw_key, try(decode(d.msg_value)) AS raw_value
FROM decoded d
LEFT JOIN readings r ON d.msg_partition = r.msg_partition AND d.msg_offset = r.msg_offset
WHERE r.msg_offset IS NULL"""


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings that arrive after a same-or-newer reading of their station."""
    return snap_ops.late_readings(model.readings(spark, tables_dir))


LATE_READINGS_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT * FROM (
  SELECT stt_id, crt_dttm, msg_ts, msg_partition, msg_offset,
         max(crt_dttm) OVER (PARTITION BY stt_id ORDER BY msg_ts, msg_partition, msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM readings) WHERE newest_before >= crt_dttm"""


def count_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the parked-bike count is encoded across distinct raw records.

    Uses Spark's VARIANT type, which keeps JSON scalar types, to tell a bare
    number from quoted text.
    """
    records = snap_ops.distinct_records(model.feed(spark, tables_dir).select(
        "msg_partition", "msg_offset", "msg_value"))
    v = json_value(utf8_text("msg_value"))
    with_v = records.select(v.alias("v"))
    field = F.expr("variant_get(v, '$.TOT_PRK_CNT')")
    field_type = F.expr("schema_of_variant(variant_get(v, '$.TOT_PRK_CNT'))")
    text = F.expr("try_variant_get(v, '$.TOT_PRK_CNT', 'string')")
    is_object = F.expr("schema_of_variant(v)").startswith("OBJECT")
    number_types = (field_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                    | field_type.startswith("DECIMAL"))
    fmt = (F.when(F.col("v").isNull() | ~is_object, F.lit("no_value"))
           .when(field.isNull(), F.lit("absent"))
           .when(F.expr("is_variant_null(variant_get(v, '$.TOT_PRK_CNT'))"), F.lit("json_null"))
           .when(number_types, F.lit("number"))
           .when((field_type == "STRING") & text.rlike(r"\A[0-9]+\z"), F.lit("digit_text"))
           .when((field_type == "STRING") & text.rlike(r"\A[0-9]+\.[0-9]+\z"), F.lit("decimal_text"))
           .otherwise(F.lit("other_text")))
    return with_v.groupBy(fmt.alias("count_format")).agg(F.count(F.lit(1)).alias("records"))


COUNT_FORMAT_REPORT_SQL = "WITH " + RECORDS_SQL_CTES + """
SELECT count_format, count(*) AS records FROM (
  SELECT CASE
    WHEN vj IS NULL THEN 'no_value'
    WHEN json_type(vj, '$.TOT_PRK_CNT') IS NULL THEN 'absent'
    WHEN json_type(vj, '$.TOT_PRK_CNT') = 'NULL' THEN 'json_null'
    WHEN json_type(vj, '$.TOT_PRK_CNT') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
    WHEN json_type(vj, '$.TOT_PRK_CNT') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(vj, '$.TOT_PRK_CNT'), '[0-9]+') THEN 'digit_text'
    WHEN json_type(vj, '$.TOT_PRK_CNT') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(vj, '$.TOT_PRK_CNT'), '[0-9]+\\.[0-9]+') THEN 'decimal_text'
    ELSE 'other_text' END AS count_format
  FROM objs) GROUP BY count_format"""


def repeated_messages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose readings arrive more than once per poll time.

    Two aggregation levels: per station and time (partial aggregation absorbs
    a hot station's copies map-side), then per station.
    """
    decoded = model.decoded(spark, tables_dir).where(
        F.col("stt_id").isNotNull() & F.col("crt_ts").isNotNull())
    # A null count is its own value: compare counts as text with a null marker.
    count_key = F.coalesce(F.col("tot_prk_cnt").cast("string"), F.lit("null"))
    per_time = decoded.groupBy("stt_id", "crt_ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(count_key).alias("lo"), F.max(count_key).alias("hi"))
    repeated = per_time.where(F.col("n") > 1)
    return repeated.groupBy("stt_id").agg(
        F.count(F.lit(1)).alias("repeated_times"),
        F.sum(F.col("n") - 1).alias("extra_records"),
        F.sum(F.when(F.col("lo") != F.col("hi"), 1).otherwise(0)).cast("long").alias("conflicting_times"))


REPEATED_MESSAGES_REPORT_SQL = "WITH " + RECORDS_SQL_CTES + """
, per_time AS (
  SELECT stt_id, crt_ts, count(*) AS n,
         count(DISTINCT coalesce(CAST(tot_prk_cnt AS VARCHAR), 'null')) AS kinds
  FROM decoded WHERE stt_id IS NOT NULL AND crt_ts IS NOT NULL GROUP BY stt_id, crt_ts)
SELECT stt_id, count(*) AS repeated_times, CAST(sum(n - 1) AS BIGINT) AS extra_records,
       CAST(sum(CASE WHEN kinds > 1 THEN 1 ELSE 0 END) AS BIGINT) AS conflicting_times
FROM per_time WHERE n > 1 GROUP BY stt_id"""


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker partition: offset range received and offsets missing in it."""
    feed = model.feed(spark, tables_dir).select("msg_partition", "msg_offset")
    per_offset = feed.distinct()
    return (per_offset.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"))
        .withColumn("missing_offsets",
                    F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")))


OFFSET_GAP_REPORT_SQL = """
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS records,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets
FROM station_feed GROUP BY msg_partition"""

# Offset of the poll wall clock from UTC, in seconds (local time is UTC+9).
POLL_CLOCK_UTC_OFFSET_SECONDS = 9 * 3600


def ingest_delay_percentiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Per poll hour: median, 99th percentile and maximum delay from poll to broker.

    Percentiles use Spark's mergeable quantile sketch (``percentile_approx``),
    which aggregates partially per task and never gathers a group's delays in
    one place; ``accuracy`` bounds the rank error to about 1/accuracy.
    """
    decoded = model.decoded(spark, tables_dir).where(F.col("crt_ts").isNotNull())
    delay = (elapsed_seconds_exact(F.col("crt_ts"), F.col("msg_ts"))
             + F.lit(float(POLL_CLOCK_UTC_OFFSET_SECONDS)))
    text = F.col("crt_dttm")
    keyed = decoded.select(
        F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2)).alias("ymd"),
        F.substring(text, 12, 2).alias("hh"), delay.alias("delay_s"))
    return keyed.groupBy("ymd", "hh").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("delay_s", 0.5, accuracy).alias("p50_delay_s"),
        F.percentile_approx("delay_s", 0.99, accuracy).alias("p99_delay_s"),
        F.max("delay_s").alias("max_delay_s"))


INGEST_DELAY_PERCENTILES_SQL = "WITH " + RECORDS_SQL_CTES + """
, delays AS (
  SELECT strftime(crt_ts, '%Y%m%d') AS ymd, strftime(crt_ts, '%H') AS hh,
         (epoch_us(msg_ts) - epoch_us(crt_ts))::DOUBLE / 1e6 + 32400 AS d
  FROM decoded WHERE crt_ts IS NOT NULL)
SELECT ymd, hh, count(*) AS records, quantile_disc(d, 0.5) AS p50_delay_s,
       quantile_disc(d, 0.99) AS p99_delay_s, max(d) AS max_delay_s
FROM delays GROUP BY ymd, hh"""


def feed_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw arrival volume per broker hour: rows, key bytes and value bytes."""
    feed = model.feed(spark, tables_dir)
    return feed.groupBy(utc_hour_floor(F.col("msg_ts")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("msg_key")), F.lit(0)).cast("long").alias("key_bytes"),
        F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).cast("long").alias("value_bytes"))


FEED_HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', msg_ts AT TIME ZONE 'UTC') AS arrival_hour, count(*) AS records,
       CAST(coalesce(sum(octet_length(msg_key)), 0) AS BIGINT) AS key_bytes,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM station_feed GROUP BY 1"""


def feed_poll_latency_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the median, tail and greatest delay between poll and broker arrival, to find slow pages.

    Each station and poll counts once, by its first arrival.  Percentiles are values that
    occurred, at rank ceil(p * n); counting equal delays first keeps the exact ranks cheap.
    """
    delay = (F.unix_micros("msg_ts") - F.unix_micros("crt_dttm") + 9 * 3600 * 1_000_000).alias("delay")
    counted = model.readings(spark, tables_dir).select("stt_id", delay).groupBy("stt_id", "delay").agg(
        F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy("stt_id").orderBy("delay")
    ranked = counted.select("stt_id", "delay", "n", F.sum("n").over(up_to).alias("rank"),
                            F.sum("n").over(Window.partitionBy("stt_id")).alias("readings"))

    def at(percent: int) -> Column:
        # rank >= ceil(p * n) exactly when 100 * rank >= percent * n, in whole numbers
        return (F.min(F.when(100 * F.col("rank") >= percent * F.col("readings"), F.col("delay"))) / 1e6)

    return ranked.groupBy("stt_id").agg(
        F.max("readings").alias("readings"), at(50).alias("p50_delay_s"), at(99).alias("p99_delay_s"),
        (F.max("delay") / 1e6).alias("max_delay_s"))


FEED_POLL_LATENCY_BY_STATION_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT stt_id, count(*) AS readings, quantile_disc(d, 0.5) / 1e6 AS p50_delay_s,
       quantile_disc(d, 0.99) / 1e6 AS p99_delay_s, max(d) / 1e6 AS max_delay_s
FROM (SELECT stt_id, epoch_us(msg_ts) - epoch_us(crt_dttm) + 32400000000 AS d FROM readings) GROUP BY stt_id"""
