"""Daily loads, stored tables, forecasts and alerts on small feeds; all readings are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from dockflow.operators.flows import FLOW_COLUMNS, FLOW_SCHEMA
from dockflow.operators.relational import latest_within
from dockflow.plans import flow_loads, lake, model, stock_model
from dockflow.sinks import catalog
from tests.compare import duck, rows_of, spark_rows, sql_rows
from tests.feedrows import FEED_DDL, golden_rows, record, write_tables


def test_latest_value_within_an_age_equals_brute_force(spark):
    r = random.Random(4)
    start = dt.datetime(2024, 1, 5)
    time = lambda: start + dt.timedelta(seconds=r.randrange(0, 7200, 20))
    rows = {(r.choice("AB"), time()) for _ in range(150)} | {("C", start), ("A", None)}
    events = sorted({(r.choice("AB"), time()): r.choice([None, 1, 2, 3]) for _ in range(60)}.items())
    found = latest_within(spark.createDataFrame(sorted(rows, key=str), "k string, at timestamp"),
                          spark.createDataFrame([(*k, v) for k, v in events], "k string, t timestamp, v int"), "k", "at", "t", "v", 600)
    want = []
    for k, at in rows:
        near = [(t, v) for (e, t), v in events if e == k and v is not None and at and 0 <= (at - t).total_seconds() <= 600]
        want.append((k, at, max(near)[1] if near else None))
    assert spark_rows(found) == rows_of(want)


def test_daily_loads_mend_earlier_days_and_can_be_repeated(spark, scratch_dir):
    late = dt.datetime(2024, 1, 6, 16)  # arrives on the next local day
    rows = golden_rows() + [record(50, "A", "2024-01-06 00:00:20", 1, arrival=late), record(51, "B", "2024-01-06 00:12:00", 3, arrival=late),
                            record(52, "A", "2024-01-05 23:59:30", 99, arrival=late)]
    feed = spark.createDataFrame(rows, FEED_DDL)
    folder = write_tables(spark, os.path.join(scratch_dir, "t"), rows)
    readings, table = os.path.join(scratch_dir, "readings"), "loads.flows"
    flow_loads.create_flow_table(spark, table, os.path.join(scratch_dir, "flows"))
    spark.createDataFrame([], flow_loads.READING_SCHEMA).write.partitionBy("load_ymd", "ymd").parquet(readings)
    load = lambda day: flow_loads.load_day(spark, feed, day, table, readings)
    reports = [load(day) for day in ("20240105", "20240106", "20240107")]
    assert [r[1] for r in reports] == [5, 9, 3]
    assert reports[2][2] > 0 and reports[2][3] > 0  # late records add rows and change some
    assert reports[2][4] == sum(r[2] for r in reports)
    want = spark_rows(model.flows(spark, folder).select(*FLOW_COLUMNS))
    assert spark_rows(spark.table(table).select(*FLOW_COLUMNS)) == want
    for day, report in (("20240106", reports[1]), ("20240107", reports[2])):
        assert load(day) == (day, report[1], 0, 0, len(want))
    assert spark_rows(spark.table(table).select(*FLOW_COLUMNS)) == want


def test_stored_tables_answer_without_the_feed(spark, sf0001):
    flow_table, stats_table = lake.store_lake_tables(spark, sf0001)
    answer = lake.newest_day_against_usual(spark, flow_table, stats_table, model.holidays(spark, sf0001))
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "msg_key" not in plan and "station_feed" not in plan
    assert "PartitionFilters: [isnotnull(ymd" in plan
    assert spark_rows(answer, 6) == sql_rows(duck(sf0001), lake.UNUSUAL_STATION_HOURS_SQL, 6)


def test_compaction_leaves_partitions_of_one_file_alone(spark, scratch_dir):
    location, table = os.path.join(scratch_dir, "flows"), "selective.flows"
    row = lambda hh: spark.createDataFrame([("A", "n", 0, 0, 1, "1", "2", None, "20240105", hh)], FLOW_SCHEMA)
    for hh in ("10", "11", "11"):
        catalog.partitioned_append(row(hh), location, ["ymd", "hh"])
    catalog.create_database(spark, "selective")
    catalog.create_external_table(spark, table, FLOW_SCHEMA, location, ["ymd", "hh"])
    catalog.recover_partitions(spark, table)
    files = lambda hh: set(glob.glob(os.path.join(location, "ymd=20240105", f"hh={hh}", "*.parquet")))
    before = files("10"), files("11")
    assert catalog.compact_partitions(spark, table, location, ["ymd", "hh"]) == 1
    assert files("10") == before[0] and len(files("11")) == 1 and not files("11") & before[1]
    assert spark.table(table).count() == 3
    assert catalog.compact_partitions(spark, table, location, ["ymd", "hh"]) == 0


def test_stock_model_beats_no_change_and_sees_no_later_reading(spark, sf001):
    out = stock_model.next_hour_stock_model(spark, sf001)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("observed_stock")))
    rows, finite, model_error, no_change = out.agg(
        F.count(F.lit(1)), F.count(F.when(F.abs("predicted_stock") < float("inf"), 1)), error("predicted_stock"), error("current_stock")).first()
    assert rows == finite > 0 and model_error <= 0.85 * no_change

    holidays = model.holidays(spark, sf001)
    time = lambda minutes: dt.datetime(2025, 10, 7, 8) + dt.timedelta(minutes=minutes)
    readings = lambda last: spark.createDataFrame([("ST-1", time(m), 5 + m // 60) for m in (0, 60, 120)] + [("ST-1", time(180), last)],
                                                  "stt_id string, crt_dttm timestamp, stock int")
    usual = spark.createDataFrame([("ST-1", "WEEKDAY 18", 4.0), ("ST-1", "WEEKDAY 20", 9.0)], "stt_id string, slot string, usual double")
    seen = lambda last: spark_rows(stock_model.with_features(readings(last), usual, holidays).drop("next_stock"))
    assert seen(1) == seen(900) and len(seen(1)) == 3
    assert stock_model.predict(stock_model.with_features(readings(1), usual, holidays), stock_model.train(
        stock_model.with_features(readings(1).limit(0), usual, holidays))).where("predicted_stock = current_stock").count() == 3
