"""Flow jobs: the flow table itself and the reports read from it.

``station_flows`` is the pure conversion; ``station_flows_batch`` is the job
that also writes the external, day- and hour-partitioned flow table and
registers its partitions.  The reports answer the lake's dashboard questions:
rentals and returns per hour, per station and day, per district, busiest
stations and hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.calendar import with_day_type
from dockflow.functions.timekeys import utc_ymd
from dockflow.operators.flows import FLOW_COLUMNS, FLOW_SCHEMA
from dockflow.operators.joins import broadcast_if_small, distinct_mapping
from dockflow.plans import model
from dockflow.plans.model import FLOWS_SQL, READINGS_SQL_CTES, TYPED_FLOWS_SQL_CTES
from dockflow.session import run_folder, run_suffix
from dockflow.sinks import catalog

FLOW_DATABASE = "bicycle"
FLOW_TABLE = "bicycle_rent_info"
PARTITION_COLUMNS = ["ymd", "hh"]


def station_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station rental and return counts at each poll (not written)."""
    return model.flows(spark, tables_dir)


STATION_FLOWS_SQL = FLOWS_SQL


def write_flow_table(spark: SparkSession, flows: DataFrame, table: str, location: str) -> None:
    """Create the external flow table if absent, write flows, register partitions.

    The hours that ``flows`` has are replaced, so a second run changes nothing.
    """
    catalog.create_database(spark, table.split(".")[0])
    catalog.create_external_table(spark, table, FLOW_SCHEMA, location, PARTITION_COLUMNS)
    catalog.overwrite_partitions(flows.select(*FLOW_COLUMNS), location, PARTITION_COLUMNS)
    catalog.recover_partitions(spark, table)
    spark.catalog.refreshTable(table)


def new_flow_table(spark: SparkSession) -> tuple[str, str]:
    """A fresh flow table name and storage folder for one run."""
    return (f"{FLOW_DATABASE}.{FLOW_TABLE}_{run_suffix()}", run_folder(spark, "bicycle_rent_info"))


def station_flows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the whole feed to flows, write the partitioned table, read it back."""
    table, location = new_flow_table(spark)
    write_flow_table(spark, model.flows(spark, tables_dir), table, location)
    return spark.table(table).select(*FLOW_COLUMNS)


STATION_FLOWS_BATCH_SQL = FLOWS_SQL


def latest_flow_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ``ymd`` with flow rows and its row count; one row even when empty."""
    per_day = model.flows(spark, tables_dir).groupBy("ymd").agg(F.count(F.lit(1)).alias("n"))
    return per_day.agg(F.max("ymd").alias("latest_ymd"),
                       F.coalesce(F.max_by("n", "ymd"), F.lit(0)).cast("long").alias("day_rows"))


LATEST_FLOW_DAY_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT (SELECT max(ymd) FROM flows) AS latest_ymd,
       (SELECT count(*) FROM flows WHERE ymd = (SELECT max(ymd) FROM flows)) AS day_rows"""


def hourly_flow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide rentals and returns per day and hour."""
    return model.flows(spark, tables_dir).groupBy("ymd", "hh").agg(
        F.sum("rent_cnt").cast("long").alias("rent_total"),
        F.sum("return_cnt").cast("long").alias("return_total"),
        F.countDistinct("stt_id").alias("stations"),
        F.count(F.lit(1)).alias("flow_rows"))


HOURLY_FLOW_REPORT_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT ymd, hh, CAST(sum(rent_cnt) AS BIGINT) AS rent_total,
       CAST(sum(return_cnt) AS BIGINT) AS return_total,
       count(DISTINCT stt_id) AS stations, count(*) AS flow_rows
FROM flows GROUP BY ymd, hh"""


def station_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals, returns and net inflow per station and day."""
    agg = model.flows(spark, tables_dir).groupBy("stt_id", "ymd").agg(
        F.sum("rent_cnt").cast("long").alias("rent_total"),
        F.sum("return_cnt").cast("long").alias("return_total"),
        F.count(F.lit(1)).alias("flow_rows"))
    return agg.select("stt_id", "ymd", "rent_total", "return_total",
                      (F.col("return_total") - F.col("rent_total")).alias("net_flow"), "flow_rows")


STATION_DAILY_FLOWS_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT stt_id, ymd, CAST(sum(rent_cnt) AS BIGINT) AS rent_total,
       CAST(sum(return_cnt) AS BIGINT) AS return_total,
       CAST(sum(return_cnt) - sum(rent_cnt) AS BIGINT) AS net_flow, count(*) AS flow_rows
FROM flows GROUP BY stt_id, ymd"""


def station_district_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One district per station; exact repeats of a mapping row count once."""
    return distinct_mapping(model.districts(spark, tables_dir), "stt_id")


def district_hourly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals and returns per district, day and hour; unmapped stations left out."""
    flows = model.flows(spark, tables_dir)
    mapping = broadcast_if_small(station_district_map(spark, tables_dir))
    return flows.join(mapping, "stt_id").groupBy("district", "ymd", "hh").agg(
        F.sum("rent_cnt").cast("long").alias("rent_total"),
        F.sum("return_cnt").cast("long").alias("return_total"),
        F.countDistinct("stt_id").alias("stations"))


DISTRICT_HOURLY_FLOWS_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT d.district, f.ymd, f.hh, CAST(sum(f.rent_cnt) AS BIGINT) AS rent_total,
       CAST(sum(f.return_cnt) AS BIGINT) AS return_total, count(DISTINCT f.stt_id) AS stations
FROM flows f JOIN (SELECT DISTINCT stt_id, district FROM station_districts) d USING (stt_id)
GROUP BY d.district, f.ymd, f.hh"""


def top_rental_stations_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` stations with the most rentals (ties by station id).

    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` per day in
    each task before the shuffle, so a day is never gathered whole.
    """
    per_station = model.flows(spark, tables_dir).groupBy("ymd", "stt_id").agg(
        F.sum("rent_cnt").cast("long").alias("rent_total"))
    w = Window.partitionBy("ymd").orderBy(F.col("rent_total").desc(), F.col("stt_id").asc())
    return (per_station.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("ymd", F.col("rank").cast("int").alias("rank"), "stt_id", "rent_total"))


TOP_RENTAL_STATIONS_DAILY_SQL = "WITH " + READINGS_SQL_CTES + """
, per AS (SELECT ymd, stt_id, CAST(sum(rent_cnt) AS BIGINT) AS rent_total FROM flows GROUP BY ymd, stt_id)
SELECT ymd, CAST(rank AS INTEGER) AS rank, stt_id, rent_total FROM (
  SELECT *, row_number() OVER (PARTITION BY ymd ORDER BY rent_total DESC, stt_id) AS rank FROM per)
WHERE rank <= 10"""


def station_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's busiest rental hour per day type (ties to the earliest hour)."""
    flows = with_day_type(model.flows(spark, tables_dir), model.holidays(spark, tables_dir))
    per_hour = flows.groupBy("stt_id", "day_type", "hh").agg(
        F.sum("rent_cnt").cast("long").alias("total"))
    best = per_hour.groupBy("stt_id", "day_type").agg(
        F.min(F.struct((-F.col("total")).alias("neg_total"), F.col("hh"))).alias("b"))
    return (best.select("stt_id", "day_type", F.col("b.hh").alias("peak_hh"),
                        (-F.col("b.neg_total")).alias("rent_total"))
            .where(F.col("rent_total") > 0))


STATION_PEAK_HOUR_SQL = "WITH " + TYPED_FLOWS_SQL_CTES + """
, per AS (SELECT stt_id, day_type, hh, CAST(sum(rent_cnt) AS BIGINT) AS total FROM typed
          GROUP BY stt_id, day_type, hh)
SELECT stt_id, day_type, hh AS peak_hh, total AS rent_total FROM (
  SELECT *, row_number() OVER (PARTITION BY stt_id, day_type ORDER BY total DESC, hh) AS rn FROM per)
WHERE rn = 1 AND total > 0"""


def empty_full_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: readings with a count, empty readings, full readings."""
    readings = model.readings(spark, tables_dir)
    cnt, racks = F.col("tot_prk_cnt"), F.col("tot_rack_cnt")
    return readings.groupBy("stt_id", utc_ymd(F.col("crt_dttm")).alias("ymd")).agg(
        F.count(cnt).alias("readings"),
        F.count(F.when(cnt == 0, 1)).alias("empty_readings"),
        F.count(F.when(racks.isNotNull() & (cnt >= racks), 1)).alias("full_readings"))


EMPTY_FULL_READINGS_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT stt_id, strftime(crt_dttm, '%Y%m%d') AS ymd, count(tot_prk_cnt) AS readings,
       count(CASE WHEN tot_prk_cnt = 0 THEN 1 END) AS empty_readings,
       count(CASE WHEN tot_rack_cnt IS NOT NULL AND tot_prk_cnt >= tot_rack_cnt THEN 1 END) AS full_readings
FROM readings GROUP BY stt_id, strftime(crt_dttm, '%Y%m%d')"""


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension: attributes of the latest reading, first and last poll, district."""
    readings = model.readings(spark, tables_dir)
    attrs = F.struct("stt_nm", "tot_rack_cnt", "stt_lttd", "stt_lgtd")
    per_station = readings.groupBy("stt_id").agg(
        F.max_by(attrs, F.col("crt_dttm")).alias("a"),
        F.min("crt_dttm").alias("first_seen"), F.max("crt_dttm").alias("last_seen"))
    mapping = broadcast_if_small(station_district_map(spark, tables_dir))
    return per_station.join(mapping, "stt_id", "left").select(
        "stt_id", "a.stt_nm", "a.tot_rack_cnt", "a.stt_lttd", "a.stt_lgtd",
        "first_seen", "last_seen", "district")


STATION_DIRECTORY_SQL = "WITH " + READINGS_SQL_CTES + """
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stt_id ORDER BY crt_dttm DESC) rn
                            FROM readings) WHERE rn = 1),
span AS (SELECT stt_id, min(crt_dttm) AS first_seen, max(crt_dttm) AS last_seen FROM readings GROUP BY stt_id)
SELECT l.stt_id, l.stt_nm, l.tot_rack_cnt, l.stt_lttd, l.stt_lgtd, s.first_seen, s.last_seen, d.district
FROM latest l JOIN span s USING (stt_id)
LEFT JOIN (SELECT DISTINCT stt_id, district FROM station_districts) d USING (stt_id)"""


def station_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name a station was reported under, with first and last use."""
    return model.readings(spark, tables_dir).groupBy("stt_id", "stt_nm").agg(
        F.min("crt_dttm").alias("first_seen"), F.max("crt_dttm").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"))


STATION_NAME_HISTORY_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT stt_id, stt_nm, min(crt_dttm) AS first_seen, max(crt_dttm) AS last_seen, count(*) AS readings
FROM readings GROUP BY stt_id, stt_nm"""
