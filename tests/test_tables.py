"""Scans of feeds are spread over tasks of a bounded size."""

from __future__ import annotations

from dockflow.sources import tables


def test_large_feed_gets_more_tasks_than_cores(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_RECORDS", 100, raising=False)
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 100 * (cores + 1), numPartitions=cores)
    spread = tables.spread(rows, ["id"])
    assert spread.rdd.getNumPartitions() == 2 * cores
    assert spread.count() == rows.count()
