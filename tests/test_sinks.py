"""Round trips through the table operators and CSV readers, on made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dockflow.sinks import catalog
from dockflow.sources.tables import inline_table, read_csv
from tests.compare import rows_of, spark_rows

STATS = "stt_id STRING, hh STRING, day_type STRING, sum_prk_cnt BIGINT, total_data_cnt BIGINT"


def test_replace_append_and_staged_overwrite(spark):
    catalog.create_database(spark, "sinkcheck")
    table = "sinkcheck.stats"
    catalog.table_replace(inline_table(spark, [("A", "00", "WEEKDAY", 10, 2)], STATS), table)
    # Appending matches columns by name, whatever their order in the frame.
    extra = inline_table(spark, [(3, "B", 7, "01", "WEEKDAY")],
                         "total_data_cnt BIGINT, stt_id STRING, sum_prk_cnt BIGINT, hh STRING, day_type STRING")
    catalog.table_append(extra, table)
    assert spark_rows(spark.table(table)) == rows_of([("A", "00", "WEEKDAY", 10, 2), ("B", "01", "WEEKDAY", 7, 3)])
    # A rewrite computed from the table itself goes through a staging table.
    doubled = spark.table(table).withColumn("sum_prk_cnt", F.col("sum_prk_cnt") * 2)
    catalog.staged_overwrite(spark, doubled, table)
    assert spark_rows(spark.table(table)) == rows_of([("A", "00", "WEEKDAY", 20, 2), ("B", "01", "WEEKDAY", 14, 3)])
    assert not [t for t in spark.catalog.listTables("sinkcheck") if t.name.startswith("_staging")]
    catalog.drop_table(spark, table)
    assert not spark.catalog.tableExists(table)


def test_partition_registration_failure_is_raised(spark):
    with pytest.raises(Exception):
        catalog.recover_partitions(spark, "sinkcheck.no_such_table")


def test_partitioned_table_keeps_zero_padded_hours(spark, scratch_dir):
    location = os.path.join(scratch_dir, "t")
    rows = inline_table(spark, [("A", 1, "20240105", "07")], "stt_id STRING, n INT, ymd STRING, hh STRING")
    catalog.partitioned_append(rows, location, ["ymd", "hh"])
    catalog.create_database(spark, "sinkcheck")
    catalog.create_external_table(spark, "sinkcheck.parts", "stt_id STRING, n INT, ymd STRING, hh STRING",
                                  location, ["ymd", "hh"])
    assert spark.table("sinkcheck.parts").count() == 0          # not registered yet
    catalog.recover_partitions(spark, "sinkcheck.parts")
    assert [tuple(r) for r in spark.table("sinkcheck.parts").collect()] == [("A", 1, "20240105", "07")]


def test_csv_readers_with_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "companies.csv")
    # Made-up companies; one industry name spans two lines inside quotes.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('company_id,industry\n1,"IT Services and IT Consulting"\n2,"Multi\nLine"\n3,\n')
    multi = read_csv(spark, path, "company_id BIGINT, industry STRING", multiline=True)
    assert sorted(tuple(r) for r in multi.collect()) == [
        (1, "IT Services and IT Consulting"), (2, "Multi\nLine"), (3, None)]
    plain_path = os.path.join(scratch_dir, "skills.csv")
    with open(plain_path, "w", encoding="utf-8") as fh:
        fh.write("skill_abr,skill_name\nIT,Information Technology\nx,7\n")
    plain = read_csv(spark, plain_path, "skill_abr STRING, skill_name STRING")
    assert sorted(tuple(r) for r in plain.collect()) == [("IT", "Information Technology"), ("x", "7")]
