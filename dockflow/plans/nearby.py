"""Answers that depend on where stations lie: other stations for riders, and trips for trucks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.operators.nearby import FIRST_RADIUS, WHOLE_GLOBE, WIDER, latest_positions, pairs_within
from dockflow.plans import model
from dockflow.plans.forecast import REQUEST_TARGETS_SQL_CTES, station_expectations, targets
from dockflow.plans.station_care import MAX_AGE_SECONDS, TOLERANCE, project_stock
from dockflow.plans.stats import demand_profile, hourly_stats_from_flows
from dockflow.session import materialize
from dockflow.sources.tables import read_table

ALTERNATIVES = 3
HOUR = ["hh", "day_type"]


def nearest_with_bikes(questions: DataFrame, candidates: DataFrame, count: int = ALTERNATIVES) -> DataFrame:
    """The ``count`` nearest candidates of each question, as an array ``found``; ties go to the smaller id.

    ``questions`` (stt_id, hh, day_type, lat, lng) are distinct; ``candidates`` have the columns
    other_id, expected_stock, hh, day_type, lat and lng.  The search radius widens only for questions
    that still lack answers, so each meets few stations besides its nearest.  A question is also
    settled once it has met every candidate of its hour.
    """
    totals = candidates.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("total"))  # one row for each hour and day type
    open_ = materialize(questions.join(F.broadcast(totals), HOUR))
    answers, metres = [], FIRST_RADIUS
    other = F.when(F.col("other_id") != F.col("stt_id"), F.struct("distance_m", "other_id", "expected_stock"))
    while True:
        met = pairs_within(open_, candidates, metres, tuple(HOUR)).groupBy("stt_id", *HOUR).agg(
            F.count(F.lit(1)).alias("met"), F.slice(F.array_sort(F.collect_list(other)), 1, count).alias("found"))
        searched = materialize(open_.join(met, ["stt_id", *HOUR], "left"))
        settled = F.coalesce((F.size("found") >= count) | (F.col("met") >= F.col("total")), F.lit(False)) | F.lit(metres > WHOLE_GLOBE)
        answers.append(searched.where(settled).select("stt_id", *HOUR, "found"))
        open_ = searched.where(~settled).select(*open_.columns)
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, answers)
        metres *= WIDER


def alternatives_for(requests: DataFrame, readings: DataFrame, stats: DataFrame, holidays: DataFrame) -> DataFrame:
    """For each station request, the nearest other stations that report and should have a bike at the target time.

    Equal questions are searched once.  A request for a station without a position has no answer.
    """
    asked = targets(requests.where("stt_id is not null"), holidays).where("hh is not null").select("request_id", "stt_id", *HOUR)
    places = materialize(latest_positions(readings))
    latest = readings.agg(F.unix_seconds(F.max("crt_dttm")).alias("now"))
    # ``latest`` has one row, so this join only filters.
    reporting = places.join(F.broadcast(latest), F.unix_seconds("last_seen") >= F.col("now") - MAX_AGE_SECONDS)
    candidates = materialize(station_expectations(stats).where("expected_stock >= 1").join(reporting, "stt_id").select(
        F.col("stt_id").alias("other_id"), "expected_stock", *HOUR, "lat", "lng"))
    questions = asked.select("stt_id", *HOUR).distinct().join(places.select("stt_id", "lat", "lng"), "stt_id")
    answers = nearest_with_bikes(questions, candidates)
    return asked.join(answers, ["stt_id", *HOUR]).select("request_id", F.posexplode("found").alias("at", "f")).select(
        "request_id", (F.col("at") + 1).alias("rank"), F.col("f.other_id").alias("stt_id"), "f.distance_m", "f.expected_stock")


def nearby_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where else to find a bike: up to three stations near the one asked about."""
    readings, holidays = materialize(model.readings(spark, tables_dir)), model.holidays(spark, tables_dir)
    stats = hourly_stats_from_flows(model.flows_of(readings), holidays)
    return alternatives_for(read_table(spark, tables_dir, "forecast_requests"), readings, stats, holidays)


NEARBY_ALTERNATIVES_SQL = "WITH " + REQUEST_TARGETS_SQL_CTES + r""",
spots AS (
  SELECT stt_id, crt_dttm, CASE WHEN regexp_full_match(stt_lttd, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stt_lttd AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(stt_lgtd, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(stt_lgtd AS DOUBLE) END AS lng
  FROM readings
),
places AS (
  SELECT stt_id, arg_max(lat, crt_dttm) AS lat, arg_max(lng, crt_dttm) AS lng FROM spots
  WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0) GROUP BY stt_id
),
reporting AS (
  SELECT stt_id FROM readings GROUP BY stt_id HAVING max(crt_dttm) >= (SELECT max(crt_dttm) FROM readings) - INTERVAL 600 SECOND
),
options AS (
  SELECT q.request_id, x.stt_id, x.e AS expected_stock,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))))) AS BIGINT) AS distance_m
  FROM req_keys q JOIN places a ON a.stt_id = q.stt_id
  JOIN expect x ON x.hh = q.hh AND x.day_type = q.day_type AND x.stt_id <> q.stt_id AND x.e >= 1
  JOIN places b ON b.stt_id = x.stt_id JOIN reporting r ON r.stt_id = x.stt_id
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance_m, stt_id) AS INTEGER) AS rank,
       stt_id, distance_m, expected_stock
FROM options QUALIFY rank <= 3"""


PLAN_HOURS = 24
ROUNDS_AT_ONCE = 3  # rounds of trips in one Spark job


def bikes_wanted(projected: DataFrame) -> DataFrame:
    """How many bikes each station should get, or give if negative, to keep its highest and lowest stock equally far from the limits."""
    low, high = F.least("current_stock", "least"), F.greatest("current_stock", "most")
    exact = (F.col("tot_rack_cnt") - low - high) / 2
    whole = F.when(F.abs(exact - F.round(exact)) <= TOLERANCE, F.round(exact)).otherwise(exact).cast("long")
    wish = F.least(F.greatest(whole, -F.col("current_stock")), F.col("tot_rack_cnt") - F.col("current_stock"))
    return (projected.where("tot_rack_cnt > 0").groupBy("stt_id", "current_stock", "tot_rack_cnt")
            .agg(F.min("projected_stock").alias("least"), F.max("projected_stock").alias("most"))
            .select("stt_id", wish.cast("long").alias("wish")))


def serve_first_pairs(pairs: DataFrame) -> DataFrame:
    """Move bikes in every pair that comes first for both its stations.

    No other pair can change what such a pair moves, so serving all of them at once gives the
    same trips as serving all pairs one by one, the nearest first.
    """
    by_from, by_to = Window.partitionBy("from_stt_id"), Window.partitionBy("to_stt_id")
    can_move = (F.col("give") > 0) & (F.col("take") > 0)
    first = lambda other, side: F.min(F.when(can_move, F.struct("distance_m", other))).over(side)[other] == F.col(other)
    return (pairs.withColumn("_first", first("to_stt_id", by_from))
            .withColumn("_first", F.col("_first") & first("from_stt_id", by_to))
            .withColumn("_now", F.when(F.col("_first") & can_move, F.least("give", "take")).otherwise(0))
            .withColumn("take", F.col("take") - F.max("_now").over(by_to))
            .withColumn("give", F.col("give") - F.max("_now").over(by_from))
            .withColumn("bikes", F.col("bikes") + F.col("_now")).drop("_first", "_now"))


def plan_trips(wishes: DataFrame) -> DataFrame:
    """Trips from stations with a negative ``wish`` to those with a positive one, the nearest pairs first.

    ``wishes`` have stt_id, wish, lat and lng.  Near pairs are settled before farther ones are
    formed, so only stations still open meet over a longer way.
    """
    open_, trips, metres = materialize(wishes.where("wish <> 0")), [], FIRST_RADIUS
    while open_.agg(F.countDistinct(F.signum("wish"))).first()[0] == 2:
        givers = open_.where("wish < 0").select(F.col("stt_id").alias("from_stt_id"), (-F.col("wish")).alias("give"), "lat", "lng")
        takers = open_.where("wish > 0").select(F.col("stt_id").alias("to_stt_id"), F.col("wish").alias("take"), "lat", "lng")
        pairs = materialize(pairs_within(givers, takers, metres).withColumn("bikes", F.lit(0).cast("long")))
        while not pairs.where("give > 0 and take > 0").isEmpty():
            for _ in range(ROUNDS_AT_ONCE):
                pairs = serve_first_pairs(pairs)
            pairs = materialize(pairs.where("bikes > 0 or (give > 0 and take > 0)"))
        trips.append(pairs.where("bikes > 0").select("from_stt_id", "to_stt_id", "bikes", "distance_m"))
        moved = trips[-1].select(F.explode(F.array(
            F.struct(F.col("from_stt_id").alias("stt_id"), F.col("bikes").alias("change")),
            F.struct(F.col("to_stt_id").alias("stt_id"), (-F.col("bikes")).alias("change")))).alias("m")).select("m.*")
        left = F.col("wish") + F.coalesce("change", F.lit(0))
        open_ = materialize(open_.join(moved.groupBy("stt_id").agg(F.sum("change").alias("change")), "stt_id", "left")
                            .select("stt_id", left.alias("wish"), "lat", "lng").where("wish <> 0"))
        metres *= WIDER
    empty = wishes.sparkSession.createDataFrame([], "from_stt_id string, to_stt_id string, bikes long, distance_m long")
    return reduce(DataFrame.unionByName, trips, empty)


def rebalancing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bikes trucks should move so that stations get through the next day neither empty nor full."""
    readings, holidays = materialize(model.readings(spark, tables_dir)), model.holidays(spark, tables_dir)
    profile = demand_profile(model.flows_of(readings), holidays)
    wishes = bikes_wanted(project_stock(readings, profile, holidays, PLAN_HOURS))
    return plan_trips(wishes.join(latest_positions(readings).drop("last_seen"), "stt_id"))
