"""Behaviour of the maintenance jobs: daily statistics folding, compaction, percentiles."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from dockflow.operators.flows import FLOW_COLUMNS, FLOW_SCHEMA
from dockflow.operators.stats import merge_additive
from dockflow.plans import feed_quality, lake, model, stats
from dockflow.plans.flows import PARTITION_COLUMNS, write_flow_table
from dockflow.sinks import catalog
from tests.compare import rows_of, spark_rows
from tests.feedrows import golden_rows, write_tables


def _stats_rows(df):
    return spark_rows(df.select("stt_id", "hh", "day_type", "sum_prk_cnt", "total_data_cnt"))


def test_merge_additive_counts_missing_sides_as_zero(spark):
    keys = "stt_id STRING, hh STRING, day_type STRING, sum_prk_cnt BIGINT, total_data_cnt BIGINT"
    before = spark.createDataFrame([("A", "00", "HOLIDAY_OR_WEEKEND", 10, 2), ("Z", "08", "WEEKDAY", 5, 1)], keys)
    day = spark.createDataFrame([("A", "00", "HOLIDAY_OR_WEEKEND", 20, 3), ("B", "00", "HOLIDAY_OR_WEEKEND", 7, 2),
                                 ("C", "00", "HOLIDAY_OR_WEEKEND", 4, None)], keys)
    got = spark_rows(merge_additive(before, day, ["stt_id", "hh", "day_type"], ["sum_prk_cnt", "total_data_cnt"]))
    assert got == rows_of([("A", "00", "HOLIDAY_OR_WEEKEND", 30, 5), ("B", "00", "HOLIDAY_OR_WEEKEND", 7, 2),
                           ("C", "00", "HOLIDAY_OR_WEEKEND", 4, 0), ("Z", "08", "WEEKDAY", 5, 1)])
    merged_other_way = spark_rows(merge_additive(day, before, ["stt_id", "hh", "day_type"],
                                                 ["sum_prk_cnt", "total_data_cnt"]))
    assert merged_other_way == got


def test_daily_job_day_by_day_rerun_and_missed_days(spark, sf001, scratch_dir):
    all_flows = model.flows(spark, sf001).checkpoint(eager=True)
    days = sorted(r.ymd for r in all_flows.select("ymd").distinct().collect())
    holidays = model.holidays(spark, sf001)
    flow_table, stats_table, partials = "dailyjob.flows", "dailyjob.stats", "dailyjob.partials"
    catalog.create_database(spark, "dailyjob")
    catalog.create_external_table(spark, flow_table, FLOW_SCHEMA, os.path.join(scratch_dir, "f"),
                                  PARTITION_COLUMNS)
    lake.create_stats_tables(spark, stats_table, partials, os.path.join(scratch_dir, "s"),
                             os.path.join(scratch_dir, "p"))
    location = os.path.join(scratch_dir, "f")
    # An empty flow table leaves the statistics unchanged.
    assert lake.fold_newest_day(spark, flow_table, stats_table, partials, holidays) == []
    # Day 1, then day 1 again with more rows arriving late in the day, then a jump over missed days.
    first = all_flows.where(F.col("ymd") == days[0])
    catalog.partitioned_append(first.where(F.col("hh") < "12").select(*FLOW_COLUMNS), location, PARTITION_COLUMNS)
    lake.fold_newest_day(spark, flow_table, stats_table, partials, holidays)
    catalog.partitioned_append(first.where(F.col("hh") >= "12").select(*FLOW_COLUMNS), location, PARTITION_COLUMNS)
    lake.fold_newest_day(spark, flow_table, stats_table, partials, holidays)
    lake.fold_newest_day(spark, flow_table, stats_table, partials, holidays)
    want_first = stats.hourly_stats_from_flows(first, holidays)
    assert _stats_rows(spark.table(stats_table)) == _stats_rows(want_first)
    rest = all_flows.where(F.col("ymd") != days[0])
    catalog.partitioned_append(rest.select(*FLOW_COLUMNS), location, PARTITION_COLUMNS)
    loaded = lake.fold_newest_day(spark, flow_table, stats_table, partials, holidays)
    assert loaded == days[1:]
    lake.fold_newest_day(spark, flow_table, stats_table, partials, holidays)
    assert _stats_rows(spark.table(stats_table)) == _stats_rows(stats.hourly_stats_from_flows(all_flows, holidays))


def test_daily_job_mends_earlier_days_and_stopped_runs(spark, scratch_dir, monkeypatch):
    """Rows added to an older day count once, and a run that stops at any step is made good by the next."""
    flow_table, stats_table, partials = "mend.flows", "mend.stats", "mend.partials"
    location = os.path.join(scratch_dir, "f")
    catalog.create_database(spark, "mend")
    catalog.create_external_table(spark, flow_table, FLOW_SCHEMA, location, PARTITION_COLUMNS)
    lake.create_stats_tables(spark, stats_table, partials, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "p"))
    holidays = spark.createDataFrame([], "holiday_ymd STRING, holiday_name STRING")

    def add(day, hour, count):
        catalog.partitioned_append(spark.sql(f"""SELECT 'A' stt_id, 'n' stt_nm, 0 rent_cnt, 0 return_cnt, {count} lst_prk_cnt,
            '0' stt_lttd, '0' stt_lgtd, timestamp'2025-09-01 00:00:00' crt_dttm, '{day}' ymd, '{hour}' hh"""),
            location, PARTITION_COLUMNS)

    def fold():
        return lake.fold_newest_day(spark, flow_table, stats_table, partials, holidays)

    add("20250901", "12", 5)
    assert fold() == ["20250901"]
    add("20250901", "20", 7)
    add("20250902", "12", 1)
    for step in ("replace_table_partitions", "staged_overwrite"):
        with monkeypatch.context() as m:
            m.setattr(catalog, step, lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError, match="stopped"):
                fold()
    fold()
    assert fold() == []
    assert _stats_rows(spark.table(stats_table)) == [("A", "12", "WEEKDAY", 6, 2), ("A", "20", "WEEKDAY", 7, 1)]


def test_flow_table_can_be_written_again_and_backfill_clears_lost_hours(spark, sf001, scratch_dir):
    table, location = "again.flows", os.path.join(scratch_dir, "flows")
    flows = model.flows(spark, sf001).checkpoint(eager=True)
    write_flow_table(spark, flows, table, location)
    write_flow_table(spark, flows, table, location)
    assert spark.table(table).count() == flows.count()
    day = lake.second_feed_day(spark, sf001)
    stray = flows.where(F.col("ymd") == day).limit(1).withColumn("hh", F.lit("99"))
    catalog.partitioned_append(stray.select(*FLOW_COLUMNS), location, PARTITION_COLUMNS)
    catalog.recover_partitions(spark, table)
    audit = {(r.ymd, r.hh): (r.missing_rows, r.surplus_rows) for r in lake.audit_flow_table(
        spark.table(table), flows).collect()}
    assert audit.pop((day, "99")) == (0, 1) and set(audit.values()) == {(0, 0)}
    lake.backfill_day(spark, sf001, table, day)
    assert spark_rows(spark.table(table).select(*FLOW_COLUMNS)) == spark_rows(flows.select(*FLOW_COLUMNS))


def test_compaction_leaves_one_file_per_partition(spark, scratch_dir):
    folder = write_tables(spark, os.path.join(scratch_dir, "t"), golden_rows())
    flows_df = model.flows(spark, folder).select(*FLOW_COLUMNS)
    location = os.path.join(scratch_dir, "flows")
    catalog.create_database(spark, "compact")
    catalog.create_external_table(spark, "compact.flows", FLOW_SCHEMA, location, PARTITION_COLUMNS)
    for stamp in flows_df.select("crt_dttm").distinct().collect():
        catalog.partitioned_append(flows_df.where(F.col("crt_dttm") == stamp[0]), location, PARTITION_COLUMNS)
    catalog.recover_partitions(spark, "compact.flows")
    before = spark_rows(spark.table("compact.flows"))
    parts_before = spark.sql("SHOW PARTITIONS compact.flows").collect()
    catalog.compact_partitions(spark, "compact.flows", location, PARTITION_COLUMNS)
    assert spark_rows(spark.table("compact.flows")) == before
    assert spark.sql("SHOW PARTITIONS compact.flows").collect() == parts_before
    for part in glob.glob(os.path.join(location, "ymd=*", "hh=*")):
        assert len(glob.glob(os.path.join(part, "*.parquet"))) == 1, part


def test_backfill_rewrites_only_its_day(spark, sf001, scratch_dir):
    table, location = "backfill.flows", os.path.join(scratch_dir, "flows")
    write_flow_table(spark, model.flows(spark, sf001), table, location)
    day = lake.second_feed_day(spark, sf001)
    untouched = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(location, "ymd=*", "hh=*", "*.parquet"))
                 if f"ymd={day}" not in p}
    before = spark_rows(spark.table(table))
    lake.backfill_day(spark, sf001, table, day)
    assert spark_rows(spark.table(table)) == before
    for path, mtime in untouched.items():
        assert os.path.getmtime(path) == mtime


def test_ingest_delay_percentiles_within_tolerance(spark, sf001):
    got = {(r.ymd, r.hh): r for r in feed_quality.ingest_delay_percentiles(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW station_feed AS SELECT * FROM read_parquet('{sf001}/station_feed.parquet')")
    sql = "WITH " + model.RECORDS_SQL_CTES + """
      SELECT strftime(crt_ts, '%Y%m%d'), strftime(crt_ts, '%H'),
             list((epoch_us(msg_ts) - epoch_us(crt_ts))::DOUBLE / 1e6 + 32400 ORDER BY
                  (epoch_us(msg_ts) - epoch_us(crt_ts))) FROM decoded WHERE crt_ts IS NOT NULL GROUP BY 1, 2"""
    exact = con.execute(sql).fetchall()
    assert len(exact) == len(got)
    import math

    for ymd, hh, delays in exact:
        row = got[(ymd, hh)]
        n = len(delays)
        assert row.records == n and abs(row.max_delay_s - delays[-1]) < 1e-6
        for p, value in ((0.5, row.p50_delay_s), (0.99, row.p99_delay_s)):
            rank = math.ceil(p * n)
            slack = max(1, int(0.01 * n))
            allowed = delays[max(0, rank - 1 - slack): min(n, rank + slack)]
            assert any(abs(value - d) < 1e-6 for d in allowed) or \
                abs(value - delays[rank - 1]) <= 0.01 * abs(delays[rank - 1])
