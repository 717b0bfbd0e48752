"""Daily loads of one permanently named flow table.

Each run takes the records that arrived on one day.  It keeps their valid readings next
to those of earlier loads, and converts again only the days from the oldest new reading
on: a late record changes nothing before its own poll time.  The hours of these days are
replaced in the flow table, and the run reports what that changed.

A run can be repeated at any time.  It finds the same new readings, and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.timekeys import utc_ymd
from dockflow.operators import flows as flow_ops
from dockflow.operators import segments as seg_ops
from dockflow.operators import snapshots as snap_ops
from dockflow.operators.flows import FLOW_COLUMNS, FLOW_SCHEMA
from dockflow.operators.joins import join_stored
from dockflow.plans import model
from dockflow.plans.flows import FLOW_DATABASE, FLOW_TABLE, PARTITION_COLUMNS
from dockflow.plans.model import RECORDS_SQL_CTES, SEGMENT_FLOWS_SQL_CTES
from dockflow.session import materialize, run_folder
from dockflow.sinks import catalog

TABLE = f"{FLOW_DATABASE}.{FLOW_TABLE}"
LOCAL_HOURS = 9  # the feed's local time is so far ahead of the broker's
READING_SCHEMA = ("stt_id STRING, crt_dttm TIMESTAMP, stt_nm STRING, tot_prk_cnt INT, stt_lttd STRING, stt_lgtd STRING, "
                  "load_ymd STRING, ymd STRING")
REPORT_SCHEMA = "load_ymd STRING, new_records BIGINT, rows_added BIGINT, rows_changed BIGINT, table_rows BIGINT"


def load_time(msg_ts: Column) -> Column:
    """Local arrival time of a record."""
    return F.timestamp_micros(F.unix_micros(msg_ts) + LOCAL_HOURS * 3_600_000_000)


def records_of(feed: DataFrame, load_ymd: str) -> DataFrame:
    """The records that arrived on one local day, as a range of ``msg_ts`` that the scan can skip by."""
    start = F.unix_seconds(F.to_timestamp(F.lit(load_ymd + "Z"), "yyyyMMddX")) - LOCAL_HOURS * 3600
    return feed.where((F.col("msg_ts") >= F.timestamp_seconds(start)) & (F.col("msg_ts") < F.timestamp_seconds(start + 86_400)))


def create_flow_table(spark: SparkSession, table: str, location: str) -> None:
    """An empty flow table under ``table``; a former table of that name is unregistered, its files stay."""
    catalog.create_database(spark, table.split(".")[0])
    catalog.drop_table(spark, table)
    catalog.create_external_table(spark, table, FLOW_SCHEMA, location, PARTITION_COLUMNS)


def read_readings(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(location)


def store_new_readings(spark: SparkSession, records: DataFrame, load_ymd: str, location: str) -> DataFrame:
    """Write the readings that no earlier load has and return them.

    Later loads hold later arrivals, which never replace a reading.
    """
    readings = snap_ops.valid_readings(snap_ops.decode_snapshots(records)).withColumn("ymd", utc_ymd(F.col("crt_dttm")))
    earlier = read_readings(spark, location).where(F.col("load_ymd") < load_ymd)
    new = join_stored(readings, earlier.select("ymd", "stt_id", "crt_dttm"), ["ymd", "stt_id", "crt_dttm"], "left_anti")
    new = new.withColumn("load_ymd", F.lit(load_ymd)).select(*[c.split()[0] for c in READING_SCHEMA.split(", ")])
    catalog.overwrite_partitions(new, location, ["load_ymd", "ymd"])
    return read_readings(spark, location).where(F.col("load_ymd") == load_ymd)


def flows_from_day(readings: DataFrame, first_day: str) -> DataFrame:
    """Flows from ``first_day`` on, with counts carried over from the start of the segments that reach into it."""
    spans = materialize(seg_ops.segments_summary(seg_ops.segment_times(readings.select("crt_dttm").distinct()))
                        .where(utc_ymd(F.col("seg_end")) >= first_day).select("segment_no", "seg_start", "seg_end"))
    start = spans.agg(F.min(F.unix_micros("seg_start"))).first()[0]
    needed = readings.where((F.col("ymd") >= utc_ymd(F.timestamp_micros(F.lit(start)))) & (F.unix_micros("crt_dttm") >= start))
    return flow_ops.flows_from_segmented(seg_ops.attach_spans(needed, spans)).where(F.col("ymd") >= first_day)


def load_day(spark: SparkSession, feed: DataFrame, load_ymd: str, table: str, readings: str) -> tuple:
    """Bring ``table`` up to date with the records of one load day; returns the run's report row.

    ``readings`` is the folder with the readings of all loads.
    """
    records = records_of(feed, load_ymd)
    first = store_new_readings(spark, records, load_ymd, readings).agg(F.min("ymd")).first()[0]
    added = changed = 0
    if first is not None:
        flows = materialize(flows_from_day(read_readings(spark, readings), first).select(*FLOW_COLUMNS))
        others = [c for c in FLOW_COLUMNS if c not in ("stt_id", "crt_dttm")]
        before = spark.table(table).where(F.col("ymd") >= first).select("stt_id", "crt_dttm", F.struct(*others).alias("before"))
        added, changed = join_stored(flows, before, ["stt_id", "crt_dttm"]).agg(
            F.count(F.when(F.col("before").isNull(), 1)),
            F.count(F.when(F.col("before").isNotNull() & ~F.struct(*others).eqNullSafe(F.col("before")), 1))).first()
        catalog.replace_table_partitions(spark, flows, table, PARTITION_COLUMNS)
    return (load_ymd, records.select("msg_partition", "msg_offset").distinct().count(), added, changed, spark.table(table).count())


def daily_flow_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed day by day into an empty flow table; one report row per run."""
    feed, readings = model.feed(spark, tables_dir), run_folder(spark, "flow_readings")
    create_flow_table(spark, TABLE, run_folder(spark, FLOW_TABLE))
    spark.createDataFrame([], READING_SCHEMA).write.partitionBy("load_ymd", "ymd").parquet(readings)
    days = feed.select(utc_ymd(load_time(F.col("msg_ts"))).alias("day")).distinct().orderBy("day").collect()
    return spark.createDataFrame([load_day(spark, feed, r.day, TABLE, readings) for r in days], REPORT_SCHEMA)


# The flow table after each load day, from all records that had arrived by then.  Readings are
# numbered per run, and every later query keeps the runs apart.
DAILY_FLOW_LOADS_SQL = "WITH " + RECORDS_SQL_CTES + """,
runs AS (SELECT DISTINCT strftime(msg_ts AT TIME ZONE 'UTC' + INTERVAL 9 HOUR, '%Y%m%d') AS load_ymd FROM station_feed),
readings AS (
  SELECT run, stt_id, crt_ts AS crt_dttm, stt_nm, tot_prk_cnt, stt_lttd, stt_lgtd FROM (
    SELECT d.*, r.load_ymd AS run, row_number() OVER (PARTITION BY r.load_ymd, stt_id, crt_ts ORDER BY msg_ts, msg_partition, msg_offset) AS n
    FROM decoded d JOIN runs r ON strftime(d.msg_ts AT TIME ZONE 'UTC' + INTERVAL 9 HOUR, '%Y%m%d') <= r.load_ymd
    WHERE stt_id IS NOT NULL AND crt_ts IS NOT NULL) WHERE n = 1
),
""" + (SEGMENT_FLOWS_SQL_CTES.replace("SELECT crt_dttm, lag", "SELECT run, crt_dttm, lag").replace("OVER (ORDER BY", "OVER (PARTITION BY run ORDER BY")
       .replace("SELECT DISTINCT crt_dttm", "SELECT DISTINCT run, crt_dttm").replace("SELECT crt_dttm, prev_time,", "SELECT run, crt_dttm, prev_time,")
       .replace("USING (crt_dttm)", "USING (run, crt_dttm)").replace("PARTITION BY stt_id, segment_no", "PARTITION BY run, stt_id, segment_no")
       .replace("SELECT stt_id, stt_nm,", "SELECT run, stt_id, stt_nm,")) + """,
contents AS (SELECT run, stt_id, crt_dttm, hash(stt_nm, rent_cnt, return_cnt, lst_prk_cnt, stt_lttd, stt_lgtd) AS content FROM flows),
steps AS (SELECT *, lag(content) OVER (PARTITION BY stt_id, crt_dttm ORDER BY run) AS before FROM contents)
SELECT r.load_ymd, (SELECT count(*) FROM records WHERE strftime(msg_ts AT TIME ZONE 'UTC' + INTERVAL 9 HOUR, '%Y%m%d') = r.load_ymd) AS new_records,
       count(s.run) FILTER (s.before IS NULL) AS rows_added, count(s.run) FILTER (s.before <> s.content) AS rows_changed, count(s.run) AS table_rows
FROM runs r LEFT JOIN steps s ON s.run = r.load_ymd GROUP BY r.load_ymd"""
