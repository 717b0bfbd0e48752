"""Lake table maintenance: partition registration, backfill, daily statistics, ad-hoc SQL.

The flow table is external Parquet partitioned by ``ymd`` and ``hh``.  The
daily statistics job folds new and changed days into ``station_hourly_stats``.
It keeps a ledger of per-day partial sums (partitioned by ``ymd``), so reruns
never count a day twice, and missed or later amended days are picked up on the
next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.timekeys import utc_day
from dockflow.operators import flows as flow_ops
from dockflow.operators import segments as seg_ops
from dockflow.operators.flows import FLOW_COLUMNS
from dockflow.operators.stats import STAT_KEYS, STATS_SCHEMA, safe_mean
from dockflow.plans import model
from dockflow.plans.flows import PARTITION_COLUMNS, new_flow_table, write_flow_table
from dockflow.plans.model import READINGS_SQL_CTES, TYPED_FLOWS_SQL_CTES
from dockflow.plans.stats import day_partials, hourly_stats_from_flows
from dockflow.session import materialize, run_folder, run_suffix
from dockflow.sinks import catalog

PARTIALS_SCHEMA = ("stt_id STRING, hh STRING, day_type STRING, day_sum BIGINT, day_cnt BIGINT, "
                   "day_version BIGINT, ymd STRING")


def partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """Distinct values of one partition column, from the catalog's partition list.

    The list is metadata (one entry per partition folder), not table rows.
    """
    values = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for part in row[0].split("/"):
            key, _, value = part.partition("=")
            if key == column:
                values.add(value)
    return sorted(values)


# --- registration ---------------------------------------------------------------------

def register_flow_partitions(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Declare the flow table over ``location`` if absent and register every partition folder."""
    catalog.create_database(spark, table.split(".")[0])
    catalog.create_external_table(spark, table, flow_ops.FLOW_SCHEMA, location, PARTITION_COLUMNS)
    catalog.recover_partitions(spark, table)
    return spark.table(table).groupBy("ymd", "hh").agg(F.count(F.lit(1)).alias("flow_rows"))


def flow_partitions_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write flow files straight to storage, then make them visible through the catalog."""
    table, location = new_flow_table(spark)
    catalog.partitioned_append(model.flows(spark, tables_dir).select(*FLOW_COLUMNS), location,
                               PARTITION_COLUMNS)
    register_flow_partitions(spark, table, location)
    # Registering again finds nothing new and changes nothing.
    return register_flow_partitions(spark, table, location)


# --- backfill -------------------------------------------------------------------------

def flows_for_day(spark: SparkSession, tables_dir: str, day: str, seg_times: DataFrame | None = None) -> DataFrame:
    """Flows of one ``yyyyMMdd`` day, with state carried from earlier in its segments.

    Only readings from the start of the first segment that reaches into the day
    up to the day's end are converted.  The feed's segments are worked out unless given.
    """
    seg = seg_times if seg_times is not None else model.segment_times(spark, tables_dir)
    the_day = F.to_date(F.lit(day), "yyyyMMdd")
    first_seg = (seg.where(utc_day(F.col("crt_dttm")) == the_day)
                 .agg(F.min("segment_no").alias("s")).collect()[0]["s"])
    if first_seg is None:
        return spark.createDataFrame([], flow_ops.FLOW_SCHEMA)
    seg_start = (seg.where(F.col("segment_no") == first_seg)
                 .agg(F.min(F.unix_micros("crt_dttm")).alias("s")).collect()[0]["s"])
    readings = model.readings(spark, tables_dir).where(
        (F.col("crt_dttm") >= F.timestamp_micros(F.lit(seg_start)))
        & (utc_day(F.col("crt_dttm")) <= the_day))
    segmented = seg_ops.attach_segments(readings, seg)
    return flow_ops.flows_from_segmented(segmented).where(F.col("ymd") == F.lit(day))


def backfill_day(spark: SparkSession, tables_dir: str, table: str, day: str, seg_times: DataFrame | None = None) -> None:
    """Recompute one day and replace that day's hours in the flow table; other days stay.

    An hour that the recomputed day no longer has is cleared too.
    """
    catalog.replace_partition(materialize(flows_for_day(spark, tables_dir, day, seg_times).select(*FLOW_COLUMNS)),
                              table, "ymd", day, PARTITION_COLUMNS)


def second_feed_day(spark: SparkSession, tables_dir: str, seg_times: DataFrame | None = None) -> str | None:
    """The second calendar day of the feed's poll times (the default backfill day)."""
    seg = seg_times if seg_times is not None else model.segment_times(spark, tables_dir)
    row = seg.agg(F.date_format(F.date_add(F.min(utc_day(F.col("crt_dttm"))), 1), "yyyyMMdd")
                  .alias("d")).collect()[0]
    return row["d"]


def flow_partition_backfill(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Write the full flow table, then recompute and overwrite one day (default: the second)."""
    table, location = new_flow_table(spark)
    seg_times = model.segment_times(spark, tables_dir)
    write_flow_table(spark, model.flows(spark, tables_dir, seg_times), table, location)
    target = day or second_feed_day(spark, tables_dir, seg_times)
    if target is not None:
        backfill_day(spark, tables_dir, table, target, seg_times)
    return spark.table(table).select(*FLOW_COLUMNS)


# --- audit ---

def audit_flow_table(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per day and hour, rows of a stored flow table against recomputed ones; repeats count.

    Equal rows are counted on both sides and pair off, so a row written twice is one surplus row.
    """
    sides = (stored.select(*FLOW_COLUMNS, F.lit(1).alias("s"), F.lit(0).alias("r"))
             .unionByName(recomputed.select(*FLOW_COLUMNS, F.lit(0).alias("s"), F.lit(1).alias("r"))))
    rows = sides.groupBy(*FLOW_COLUMNS).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    return rows.groupBy("ymd", "hh").agg(
        F.sum("s").alias("stored_rows"), F.sum("r").alias("recomputed_rows"),
        F.sum(F.greatest(F.col("r") - F.col("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("r"), F.lit(0))).alias("surplus_rows"))


# --- daily statistics -------------------------------------------------------------------

def day_versions(spark: SparkSession, flow_table: str) -> DataFrame:
    """Each flow day with a hash of its list of files; writing to a day always changes it.  No row is read."""
    files = catalog.partition_files(spark, catalog.table_location(spark, flow_table), ["ymd"])
    return files.groupBy("ymd").agg(F.xxhash64(F.sort_array(F.collect_list(
        F.struct("path", "length", "modificationTime")))).alias("day_version"))


def fold_newest_day(spark: SparkSession, flow_table: str, stats_table: str, partials_table: str,
                    holidays: DataFrame) -> list[str]:
    """Fold every flow day that is new or has changed since it was loaded into the statistics.

    1. Register new flow partitions; a failed repair fails the job.
    2. The ledger of per-day partials holds the version of each day it was computed from.
       The days to load are those whose version in the flow table is another one.
    3. Only those days' partitions are read, and their days in the ledger replaced.
    4. The totals, summed from the ledger, go to a uniquely named staging table; the
       statistics table is overwritten from it and the staging table is dropped.

    The totals depend on the ledger alone, so a run that stopped anywhere is mended by the
    next one: a day is never counted twice and none is lost.  The ledger has one row per
    day, station, hour and day type, however many readings there are.  Returns the days loaded.
    """
    catalog.recover_partitions(spark, flow_table)
    spark.catalog.refreshTable(flow_table)
    loaded = spark.table(partials_table).select("ymd", "day_version").distinct()
    changed = day_versions(spark, flow_table).join(loaded, ["ymd", "day_version"], "left_anti")
    days = {r["ymd"]: r["day_version"] for r in changed.collect()}
    if days:
        flows = spark.table(flow_table).where(F.col("ymd").isin(list(days)))
        version = F.create_map(*[F.lit(x) for pair in days.items() for x in pair])[F.col("ymd")]
        partials = materialize(day_partials(flows, holidays).withColumn("day_version", version))
        catalog.replace_table_partitions(spark, partials, partials_table, ["ymd"])
        spark.catalog.refreshTable(partials_table)
    totals = spark.table(partials_table).groupBy(*STAT_KEYS).agg(
        F.sum("day_sum").alias("sum_prk_cnt"), F.sum("day_cnt").alias("total_data_cnt"))
    catalog.staged_overwrite(spark, totals, stats_table)
    return sorted(days)


def create_stats_tables(spark: SparkSession, stats_table: str, partials_table: str,
                        stats_location: str, partials_location: str) -> None:
    catalog.create_database(spark, stats_table.split(".")[0])
    catalog.create_external_table(spark, stats_table, STATS_SCHEMA, stats_location)
    catalog.create_external_table(spark, partials_table, PARTIALS_SCHEMA, partials_location, ["ymd"])


def incremental_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flow table, fold it into empty statistics, then rerun once.

    The first run loads every day (all are missing from the ledger); the rerun
    reloads the newest day without counting it twice.
    """
    flow_table, flow_location = new_flow_table(spark)
    write_flow_table(spark, model.flows(spark, tables_dir), flow_table, flow_location)
    suffix = run_suffix()
    stats_table = f"bicycle.station_hourly_stats_{suffix}"
    partials_table = f"bicycle.station_hourly_partials_{suffix}"
    create_stats_tables(spark, stats_table, partials_table, run_folder(spark, "station_hourly_stats"),
                        run_folder(spark, "station_hourly_partials"))
    holidays = model.holidays(spark, tables_dir)
    fold_newest_day(spark, flow_table, stats_table, partials_table, holidays)
    fold_newest_day(spark, flow_table, stats_table, partials_table, holidays)
    return spark.table(stats_table).select(*STAT_KEYS, "sum_prk_cnt", "total_data_cnt")


# --- ad-hoc SQL -------------------------------------------------------------------------

# A dashboard query: rentals and returns per day and hour, next to the mean
# occupancy of that hour on days of the same type.
DASHBOARD_SQL = """
WITH hourly AS (
  SELECT ymd, hh, SUM(rent_cnt) AS rentals, SUM(return_cnt) AS returns,
         COUNT(DISTINCT stt_id) AS stations
  FROM bicycle_rent_info GROUP BY ymd, hh),
typed AS (
  SELECT h.*, CASE WHEN weekday(try_to_date(h.ymd, 'yyyyMMdd')) >= 5
                     OR EXISTS (SELECT 1 FROM holiday_calendar c WHERE c.holiday_ymd = h.ymd)
                   THEN 'HOLIDAY_OR_WEEKEND' ELSE 'WEEKDAY' END AS day_type
  FROM hourly h),
occupancy AS (
  SELECT hh, day_type, SUM(sum_prk_cnt) / NULLIF(SUM(total_data_cnt), 0) AS mean_parked
  FROM station_hourly_stats GROUP BY hh, day_type)
SELECT t.ymd, t.hh, t.day_type, t.rentals, t.returns, t.stations, o.mean_parked
FROM typed t LEFT JOIN occupancy o ON t.hh = o.hh AND t.day_type = o.day_type
"""


def lake_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run analyst SQL over the lake tables, each registered under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def store_lake_tables(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Write the flow table and the statistics table from the feed; returns their names."""
    flow_table, location = new_flow_table(spark)
    write_flow_table(spark, model.flows(spark, tables_dir), flow_table, location)
    stats_table = f"{flow_table.split('.')[0]}.station_hourly_stats_{run_suffix()}"
    catalog.table_replace(hourly_stats_from_flows(spark.table(flow_table), model.holidays(spark, tables_dir)), stats_table)
    return flow_table, stats_table


def lake_adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = DASHBOARD_SQL) -> DataFrame:
    """The dashboard query over the stored flow and statistics tables."""
    flow_table, stats_table = store_lake_tables(spark, tables_dir)
    return lake_sql(spark, sql, {"bicycle_rent_info": spark.table(flow_table), "station_hourly_stats": spark.table(stats_table),
                                 "holiday_calendar": model.holidays(spark, tables_dir)})


def newest_day_against_usual(spark: SparkSession, flow_table: str, stats_table: str, holidays: DataFrame) -> DataFrame:
    """Mean stock per station and hour of the newest day next to that of earlier days of its type.

    The newest day is known from the catalog's partitions, and only its rows are read.  The
    statistics hold all days, so the newest day's own sums are taken out of them.
    """
    newest = max(partition_values(spark, flow_table, "ymd"), default="")
    day = day_partials(spark.table(flow_table).where(F.col("ymd") == newest), holidays)
    earlier = lambda total, own: F.coalesce(F.col(total), F.lit(0)) - F.col(own)
    return day.join(spark.table(stats_table), STAT_KEYS, "left").select(
        "stt_id", "hh", "ymd", "day_type", safe_mean(F.col("day_sum"), F.col("day_cnt")).alias("day_avg"),
        safe_mean(earlier("sum_prk_cnt", "day_sum"), earlier("total_data_cnt", "day_cnt")).alias("usual_avg"),
    ).withColumn("deviation", F.col("day_avg") - F.col("usual_avg"))


def unusual_station_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each station's stock on the newest day differed from the usual, answered from the stored tables."""
    flow_table, stats_table = store_lake_tables(spark, tables_dir)
    return newest_day_against_usual(spark, flow_table, stats_table, model.holidays(spark, tables_dir))


UNUSUAL_STATION_HOURS_SQL = "WITH " + TYPED_FLOWS_SQL_CTES + """,
newest AS (SELECT stt_id, hh, ymd, day_type, avg(lst_prk_cnt) AS day_avg FROM typed
           WHERE ymd = (SELECT max(ymd) FROM typed) GROUP BY ALL),
before AS (SELECT stt_id, hh, day_type, avg(lst_prk_cnt) AS usual_avg FROM typed
           WHERE ymd < (SELECT max(ymd) FROM typed) GROUP BY ALL)
SELECT n.*, b.usual_avg, n.day_avg - b.usual_avg AS deviation
FROM newest n LEFT JOIN before b USING (stt_id, hh, day_type)"""

FLOW_PARTITIONS_REGISTERED_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT ymd, hh, count(*) AS flow_rows FROM flows GROUP BY ymd, hh"""
