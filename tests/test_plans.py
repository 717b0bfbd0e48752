"""Physical plan checks: pruning, broadcasts, partial aggregation, no Python in the data path."""

from __future__ import annotations

from dockflow.operators import segments as seg_ops
from dockflow.operators.joins import join_stored
from dockflow.plans import companies, flows, model


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_poll_times_never_read_the_value_payload(spark, sf001):
    """Poll times need the key only (plus the record coordinates used to spread a small scan)."""
    times = seg_ops.poll_times(model.feed(spark, sf001))
    text = times._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("msg_value" not in line and "msg_key:binary" in line for line in scan), scan


def test_flows_broadcast_segments_and_stay_in_the_jvm(spark, sf001):
    df = flows.station_flows(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # First-arrival deduplication aggregates partially before its shuffle.
    assert "partial_min" in text


def test_skill_lookup_is_broadcast(spark, sf001):
    job_skills = spark.read.parquet(f"{sf001}/job_skills.parquet")
    skills = spark.read.parquet(f"{sf001}/skills.parquet")
    df = companies.count_jobs_by_skill(job_skills, skills)
    assert "BroadcastHashJoin" in plan_text(df)


def test_newest_day_read_prunes_partitions(spark, scratch_dir):
    import os

    from dockflow.sinks import catalog
    from dockflow.operators.flows import FLOW_SCHEMA

    rows = [("A", "n", 0, 0, 1, "1", "2", None, "20240105", "10"),
            ("A", "n", 0, 0, 1, "1", "2", None, "20240106", "11")]
    df = spark.createDataFrame(rows, FLOW_SCHEMA)
    location = os.path.join(scratch_dir, "flows")
    catalog.partitioned_append(df, location, ["ymd", "hh"])
    catalog.create_database(spark, "plancheck")
    catalog.create_external_table(spark, "plancheck.flows", FLOW_SCHEMA, location, ["ymd", "hh"])
    catalog.recover_partitions(spark, "plancheck.flows")
    from pyspark.sql import functions as F

    day = spark.table("plancheck.flows").where(F.col("ymd").isin(["20240106"]))
    text = plan_text(day)
    assert "PartitionFilters: [isnotnull(ymd" in text and "20240106" in text
    assert day.count() == 1


def test_each_message_value_is_parsed_once(spark, sf001):
    plan = model.readings(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(msg_value") == 1


def test_rows_read_back_from_a_table_are_not_broadcast(spark, scratch_dir):
    import os

    stored = os.path.join(scratch_dir, "stored")
    spark.range(1000).write.parquet(stored)
    for how in ("left", "left_anti"):
        text = plan_text(join_stored(spark.range(10), spark.read.parquet(stored), ["id"], how))
        assert "SortMergeJoin" in text and "Broadcast" not in text


def test_numbering_segments_reads_the_feed_once(spark, sf001):
    """The poll times are stored before they are used twice."""
    times = seg_ops.segment_times(seg_ops.poll_times(model.feed(spark, sf001)))
    assert "FileScan" not in plan_text(times)


def test_backfill_numbers_segments_once(spark, scratch_dir, monkeypatch):
    from dockflow.plans import lake
    from tests.feedrows import golden_rows, write_tables

    calls, number = [], model.segment_times
    monkeypatch.setattr(model, "segment_times", lambda *args: calls.append(args) or number(*args))
    assert lake.flow_partition_backfill(spark, write_tables(spark, scratch_dir, golden_rows())).count() == 10
    assert len(calls) == 1


def test_daily_statistics_read_one_day_of_flows_per_run(spark, scratch_dir, monkeypatch):
    from dockflow.plans import stats
    from tests.feedrows import golden_rows, write_tables

    read, replace = {}, stats.replace_day_partials
    monkeypatch.setattr(stats, "replace_day_partials", lambda flows, holidays, day, location: (
        read.update({day: plan_text(flows.where(flows.ymd == day))}), replace(flows, holidays, day, location)))
    stats.daily_occupancy_partials(spark, write_tables(spark, scratch_dir, golden_rows()))
    assert sorted(read) == ["20240105", "20240106"]
    assert all("PartitionFilters: [isnotnull(ymd" in plan and day in plan for day, plan in read.items())
