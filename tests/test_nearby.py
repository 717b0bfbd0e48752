"""Distances, nearest stations and truck trips against plain versions.  All stations and numbers are made up for the tests."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from dockflow.operators.nearby import latest_positions, pairs_within
from dockflow.plans import nearby
from tests.compare import assert_same, duck
from tests.feedrows import record, write_tables


def metres(a, b):
    (lat, lng), (lat2, lng2) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lng2 - lng) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(half, 1))) + 0.5)


def places(number, seed):
    """Most places in one town, some across the date line and at a pole, and some at the very same spot."""
    rng = random.Random(seed)
    town = [(37.5 + rng.uniform(-0.05, 0.05), 127 + rng.uniform(-0.05, 0.05)) for _ in range(number)]
    return town + [(0.0, 179.99), (0.0, -179.99), (89.999, 10.0), (89.999, -170.0), town[0], town[0]]


def test_pairs_within_a_radius_are_all_found(spark):
    spots = places(40, 1)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "i int, lat double, lng double")
    for radius in (1_000, 20_000, 30_000_000):
        got = {(r.i, r.j): r.distance_m for r in pairs_within(df, df.withColumnRenamed("i", "j"), radius).collect()}
        want = {(i, j): metres(a, b) for i, a in enumerate(spots) for j, b in enumerate(spots) if metres(a, b) < radius}
        assert got == want


def test_only_plain_coordinates_on_the_globe_are_positions(spark):
    rows = [("A", "37.5", "127.0"), ("B", "0", "0"), ("C", "91", "5"), ("D", "1e1", "5"), ("E", "-7", "180"), ("F", None, "5"),
            ("G", "0", "5"), ("H", " 3", "5"), ("I", "3\n", "5"), ("J", "", ""), ("K", "٣", "5")]
    df = spark.createDataFrame(rows, "stt_id string, stt_lttd string, stt_lgtd string").withColumn("crt_dttm", F.lit("2024-01-05").cast("timestamp"))
    assert {r.stt_id: (r.lat, r.lng) for r in latest_positions(df).collect()} == {"A": (37.5, 127.0), "E": (-7.0, 180.0), "G": (0.0, 5.0)}


def test_nearest_stations_equal_a_full_search(spark):
    spots, rng = places(30, 2), random.Random(3)
    hours = [("08", "WEEKDAY"), ("23", "WEEKDAY")]
    # Only two stations have bikes at 23 o'clock, so those questions run out of answers.
    options = [(f"S{i}", rng.uniform(1, 9), *h, *p) for i, p in enumerate(spots) for h in hours if h[0] == "08" or i in (4, 31)]
    questions = [(f"S{i}", *h, *p) for i, p in enumerate(spots) for h in hours]
    got = nearby.nearest_with_bikes(spark.createDataFrame(questions, "stt_id string, hh string, day_type string, lat double, lng double"),
                                    spark.createDataFrame(options, "other_id string, expected_stock double, hh string, day_type string, lat double, lng double"))
    want = {(q[0], q[1]): sorted((metres(q[3:], o[4:]), o[0], o[1]) for o in options if o[0] != q[0] and o[2] == q[1])[:3] for q in questions}
    assert {(r.stt_id, r.hh): [tuple(f) for f in r.found] for r in got.collect()} == want


def test_trips_equal_serving_all_pairs_in_turn(spark):
    spots, rng = places(40, 4), random.Random(5)
    wishes = [(f"S{i}", rng.randint(-9, 9), *p) for i, p in enumerate(spots)]
    left, want = {w[0]: w[1] for w in wishes}, set()
    for d, giver, taker in sorted((metres(a[2:], b[2:]), a[0], b[0]) for a in wishes for b in wishes if a[1] < 0 < b[1]):
        bikes = min(-left[giver], left[taker])
        if bikes > 0:
            want.add((giver, taker, bikes, d))
            left[giver], left[taker] = left[giver] + bikes, left[taker] - bikes
    schema = "stt_id string, wish long, lat double, lng double"
    assert {tuple(r) for r in nearby.plan_trips(spark.createDataFrame(wishes, schema)).collect()} == want
    assert nearby.plan_trips(spark.createDataFrame([w for w in wishes if w[1] > 0], schema)).count() == 0


def test_wishes_keep_stock_off_both_limits(spark):
    rows = [("A", 2, 20, -4.0), ("A", 2, 20, 1.0), ("B", 20, 20, 24.5), ("C", 5, None, 1.0), ("D", 5, 10, 5.0000000001), ("E", 3, 0, 3.0), ("F", 9, 10, -30.0)]
    df = spark.createDataFrame(rows, "stt_id string, current_stock int, tot_rack_cnt int, projected_stock double")
    # A: (20 + 4 - 2) / 2.  B: (20 - 20 - 24.5) / 2, cut.  F would need 15 but has one free rack.
    assert {r.stt_id: r.wish for r in nearby.bikes_wanted(df).collect()} == {"A": 11, "B": -12, "D": 0, "F": 1}


def test_a_rider_is_sent_to_the_nearest_stations_with_bikes(spark, scratch_dir):
    at = {"A": "37.500", "B": "37.501", "C": "37.502", "D": "37.503", "E": "37.504", "F": "0"}
    rows = [record(i, s, f"2024-01-05 08:{m:02d}:00", 0 if s == "B" else 5, extra={"STT_LTTD": lat, "STT_LGTD": "127.0" if s != "F" else "0"})
            for i, (s, lat, m) in enumerate((s, lat, m) for s, lat in at.items() for m in (0, 10, 20))]
    tables = write_tables(spark, scratch_dir, rows)
    asked = [(1, "A", "2024-01-08 08:30:00"), (2, "A", "2024-01-08 08:30:00"), (3, "F", "2024-01-08 08:30:00"),
             (4, "A", "soon"), (5, "A", "2024-01-06 08:30:00"), (6, None, "2024-01-08 08:30:00")]
    (spark.createDataFrame(asked, "request_id long, stt_id string, target_dttm string").withColumn("district", F.lit(None).cast("string"))
     .withColumn("requested_at", F.current_timestamp()).write.parquet(f"{tables}/forecast_requests.parquet"))
    got = nearby.nearby_alternatives(spark, tables)
    # B has no bike, F no position; request 5 asks about a Saturday, of which nothing is known.
    assert {(r.request_id, r["rank"], r.stt_id) for r in got.collect()} == {(q, n, s) for q in (1, 2) for n, s in enumerate("CDE", 1)}
    assert_same(got, duck(tables), nearby.NEARBY_ALTERNATIVES_SQL, digits=6)
