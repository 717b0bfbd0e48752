"""Occupancy statistics and profiles by station, hour and day type.

The statistics table ``station_hourly_stats`` holds, per station, hour and day
type (weekday versus weekend or holiday), the sum and count of parked-bike
readings over all flow rows.  The daily job folds new days into it; the
profiles turn sums and counts into means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.calendar import day_of_week, day_type_table, with_day_type
from dockflow.operators.joins import broadcast_if_small
from dockflow.operators.stats import STAT_KEYS, merge_additive, safe_mean, sum_count
from dockflow.plans import model
from dockflow.plans.flows import station_district_map
from dockflow.plans.model import READINGS_SQL_CTES, TYPED_FLOWS_SQL_CTES
from dockflow.session import materialize, run_folder
from dockflow.sinks.catalog import overwrite_partitions


def hourly_stats_from_flows(flows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Sum and count of parked bikes per station, hour and day type."""
    return sum_count(with_day_type(flows, holidays), STAT_KEYS)


def hourly_occupancy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics over every flow row of every day."""
    return hourly_stats_from_flows(model.flows(spark, tables_dir), model.holidays(spark, tables_dir))


HOURLY_OCCUPANCY_STATS_SQL = "WITH " + TYPED_FLOWS_SQL_CTES + "\nSELECT * FROM stats"


def day_partials(flows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per-day sums and counts: the replaceable unit the daily job stores."""
    return sum_count(with_day_type(flows, holidays), ["ymd"] + STAT_KEYS,
                     sum_name="day_sum", count_name="day_cnt")


def replace_day_partials(flows: DataFrame, holidays: DataFrame, day: str, location: str) -> None:
    """Store one day's statistics under ``location`` in place of those it had; other days stay untouched."""
    overwrite_partitions(day_partials(flows.where(F.col("ymd") == day), holidays), location, ["ymd"])


def daily_occupancy_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day statistics in a ``ymd``-partitioned table, stored by one run per day.

    The flows are stored by day first, so that each run reads its own day only.
    """
    location, holidays = run_folder(spark, "daily_occupancy_partials"), model.holidays(spark, tables_dir)
    by_day = run_folder(spark, "flows_by_day")
    overwrite_partitions(model.flows(spark, tables_dir).select("hh", "stt_id", "lst_prk_cnt", "ymd"), by_day, ["ymd"])
    flows = spark.read.schema("hh STRING, stt_id STRING, lst_prk_cnt INT, ymd STRING").parquet(by_day)
    overwrite_partitions(day_partials(flows.limit(0), holidays), location, ["ymd"])  # so that there is a table without days too
    for row in flows.select("ymd").distinct().collect():
        replace_day_partials(flows, holidays, row.ymd, location)
    schema = "stt_id STRING, hh STRING, day_type STRING, day_sum BIGINT, day_cnt BIGINT, ymd STRING"
    return spark.read.schema(schema).parquet(location).select("ymd", "stt_id", "hh", "day_type", "day_sum", "day_cnt")


DAILY_OCCUPANCY_PARTIALS_SQL = "WITH " + TYPED_FLOWS_SQL_CTES + """
SELECT ymd, stt_id, hh, day_type, CAST(coalesce(sum(lst_prk_cnt), 0) AS BIGINT) AS day_sum,
       count(lst_prk_cnt) AS day_cnt
FROM typed GROUP BY ymd, stt_id, hh, day_type"""


def stats_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of all days but the newest, merged with those of the newest day.

    Both sides come from the per-day partials; the newest day is marked by an
    equi-join to the one-row table holding the greatest ``ymd``.
    """
    partials = materialize(day_partials(model.flows(spark, tables_dir), model.holidays(spark, tables_dir)))
    newest = partials.agg(F.max("ymd").alias("_newest"))
    tagged = partials.join(F.broadcast(newest), partials["ymd"] == newest["_newest"], "left")
    is_newest = F.col("_newest").isNotNull()

    def side(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*STAT_KEYS).agg(
            F.sum("day_sum").cast("long").alias("sum_prk_cnt"),
            F.sum("day_cnt").cast("long").alias("total_data_cnt"))

    old = side(tagged.where(~is_newest))
    day = side(tagged.where(is_newest))
    return merge_additive(old, day, STAT_KEYS, ["sum_prk_cnt", "total_data_cnt"])


STATS_MERGE_SQL = HOURLY_OCCUPANCY_STATS_SQL


def day_type_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct flow day labelled weekday or weekend-or-holiday."""
    return day_type_table(model.flows(spark, tables_dir), model.holidays(spark, tables_dir))


DAY_TYPE_CALENDAR_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT d.ymd, CAST(isodow(try_strptime(d.ymd, '%Y%m%d')) AS INTEGER) AS day_of_week,
       h.holiday_ymd IS NOT NULL AS is_holiday,
       CASE WHEN isodow(try_strptime(d.ymd, '%Y%m%d')) >= 6 OR h.holiday_ymd IS NOT NULL
            THEN 'HOLIDAY_OR_WEEKEND' ELSE 'WEEKDAY' END AS day_type
FROM (SELECT DISTINCT ymd FROM flows) d
LEFT JOIN (SELECT DISTINCT holiday_ymd FROM holiday_calendar) h ON d.ymd = h.holiday_ymd"""


def average_profile(stats: DataFrame) -> DataFrame:
    """Mean parked bikes per statistics key; null where nothing was counted."""
    return stats.select(*STAT_KEYS, safe_mean(F.col("sum_prk_cnt"), F.col("total_data_cnt"))
                        .alias("avg_prk_cnt"), "total_data_cnt")


def average_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parked bikes per station, hour and day type."""
    return average_profile(hourly_occupancy_stats(spark, tables_dir))


AVERAGE_OCCUPANCY_PROFILE_SQL = "WITH " + TYPED_FLOWS_SQL_CTES + """
SELECT stt_id, hh, day_type,
       CASE WHEN total_data_cnt = 0 THEN NULL ELSE sum_prk_cnt::DOUBLE / total_data_cnt END AS avg_prk_cnt,
       total_data_cnt
FROM stats"""


def weekday_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parked bikes per station, ISO day of week and hour (holidays not special)."""
    flows = model.flows(spark, tables_dir)
    return flows.groupBy("stt_id", day_of_week(F.col("ymd")).alias("day_of_week"), "hh").agg(
        F.avg(F.col("lst_prk_cnt").cast("double")).alias("avg_prk_cnt"),
        F.count("lst_prk_cnt").alias("readings"))


WEEKDAY_OCCUPANCY_PROFILE_SQL = "WITH " + READINGS_SQL_CTES + """
SELECT stt_id, CAST(isodow(try_strptime(ymd, '%Y%m%d')) AS INTEGER) AS day_of_week, hh,
       avg(lst_prk_cnt::DOUBLE) AS avg_prk_cnt, count(lst_prk_cnt) AS readings
FROM flows GROUP BY 1, 2, 3"""


def demand_profile(flows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Average rentals and returns per station, hour and day type, per reporting day."""
    agg = with_day_type(flows, holidays).groupBy(*STAT_KEYS).agg(
        F.sum("rent_cnt").cast("long").alias("rent_total"),
        F.sum("return_cnt").cast("long").alias("return_total"),
        F.countDistinct("ymd").alias("days"))
    return agg.select(*STAT_KEYS, "rent_total", "return_total", "days",
                      safe_mean(F.col("rent_total"), F.col("days")).alias("avg_rent_cnt"),
                      safe_mean(F.col("return_total"), F.col("days")).alias("avg_return_cnt"))


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average demand over every flow row."""
    return demand_profile(model.flows(spark, tables_dir), model.holidays(spark, tables_dir))


HOURLY_DEMAND_PROFILE_SQL = "WITH " + TYPED_FLOWS_SQL_CTES + """
SELECT stt_id, hh, day_type, CAST(sum(rent_cnt) AS BIGINT) AS rent_total,
       CAST(sum(return_cnt) AS BIGINT) AS return_total, count(DISTINCT ymd) AS days,
       sum(rent_cnt)::DOUBLE / count(DISTINCT ymd) AS avg_rent_cnt,
       sum(return_cnt)::DOUBLE / count(DISTINCT ymd) AS avg_return_cnt
FROM typed GROUP BY stt_id, hh, day_type"""


def district_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parked bikes per district, hour and day type, pooling its stations' readings."""
    stats = hourly_occupancy_stats(spark, tables_dir)
    mapping = broadcast_if_small(station_district_map(spark, tables_dir))
    agg = stats.join(mapping, "stt_id").groupBy("district", "hh", "day_type").agg(
        F.sum("sum_prk_cnt").cast("long").alias("sum_prk_cnt"),
        F.sum("total_data_cnt").cast("long").alias("total_data_cnt"),
        F.countDistinct("stt_id").alias("stations"))
    return agg.withColumn("avg_prk_cnt", safe_mean(F.col("sum_prk_cnt"), F.col("total_data_cnt")))


DISTRICT_OCCUPANCY_PROFILE_SQL = "WITH " + TYPED_FLOWS_SQL_CTES + """
SELECT d.district, s.hh, s.day_type, CAST(sum(s.sum_prk_cnt) AS BIGINT) AS sum_prk_cnt,
       CAST(sum(s.total_data_cnt) AS BIGINT) AS total_data_cnt, count(DISTINCT s.stt_id) AS stations,
       CASE WHEN sum(s.total_data_cnt) = 0 THEN NULL
            ELSE sum(s.sum_prk_cnt)::DOUBLE / sum(s.total_data_cnt) END AS avg_prk_cnt
FROM stats s JOIN (SELECT DISTINCT stt_id, district FROM station_districts) d USING (stt_id)
GROUP BY d.district, s.hh, s.day_type"""
