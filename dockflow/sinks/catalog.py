"""Catalog and table maintenance for the lake.

Tables are Parquet.  The flow table is external and partitioned by day and
hour; jobs may write its files straight to storage and then register the new
partition folders with the catalog.  Statistics tables are rewritten through a
uniquely named staging table, because Spark refuses to overwrite a table from
a query that reads it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import materialize, run_suffix

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return name


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, use: bool = False) -> None:
    """Create a namespace if it is absent, and optionally make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(name)}")
    if use:
        spark.catalog.setCurrentDatabase(name)


def create_external_table(spark: SparkSession, table: str, schema: str, location: str,
                          partitioned_by: list[str] | None = None) -> None:
    """Declare a Parquet table over ``location`` if it is absent.

    An empty append first makes sure the folder exists, so that registering
    partitions of a table nothing was written to yet finds an empty table
    rather than a missing folder.
    """
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("append")
    if partitioned_by:
        writer = writer.partitionBy(*partitioned_by)
    writer.parquet(location)
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(table)} ({schema}) USING parquet"
              f"{parts} LOCATION {_sql_string(location)}")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders written straight to storage.

    A failure is raised, never swallowed: statistics computed over a table with
    unregistered partitions would silently miss days.
    """
    spark.sql(f"ALTER TABLE {_check_name(table)} RECOVER PARTITIONS")


def table_location(spark: SparkSession, table: str) -> str:
    """The storage folder of a catalog table."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_check_name(table)}").collect():
        if row[0] == "Location":
            return row[1]
    raise ValueError(f"table {table} has no location")


def partition_files(spark: SparkSession, location: str, by: list[str]) -> DataFrame:
    """The data files under a partitioned folder: their partition's values, path, size and time of change.

    The files are listed, not opened, so the cost grows with their number and not with their rows.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(location).select("path", "length", "modificationTime"))
    return files.select(*[F.regexp_extract("path", f"/{c}=([^/]*)/", 1).alias(c) for c in by], "path", "length", "modificationTime")


def replace_table_partitions(spark: SparkSession, df: DataFrame, table: str, by: list[str]) -> None:
    """Replace exactly the partitions of a catalog table that ``df`` holds rows for.

    Written through the table's folder with dynamic partition overwrite, then
    registered, so partitions absent from ``df`` keep their files.
    """
    target = spark.table(table).columns
    overwrite_partitions(df.select(*target), table_location(spark, table), by)
    recover_partitions(spark, table)
    spark.sql(f"REFRESH TABLE {_check_name(table)}")


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_check_name(table)}")


def partitioned_append(df: DataFrame, path: str, by: list[str]) -> None:
    """Append Parquet under ``by`` partition folders.

    The rebalance hint lets adaptive execution size the writer tasks: a large
    partition is split over several files and small ones are combined, instead
    of one writer task per partition value.
    """
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``, leaving the others untouched."""
    (df.hint("rebalance", *by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def replace_partition(df: DataFrame, table: str, column: str, value: str, by: list[str]) -> None:
    """Replace everything under one value of the first partition column; all else stays untouched.

    ``df`` must not read the table.  Sub-partitions that ``df`` no longer has are cleared.
    """
    if not re.fullmatch(r"[\w-]+", value):
        raise ValueError(f"not a partition value: {value!r}")
    spark, view = df.sparkSession, f"_replacement_{run_suffix()}"
    rest = [c for c in by if c != column]
    names = [c for c in spark.table(table).columns if c not in by] + rest
    df.where(F.col(column) == value).select(*names).createOrReplaceTempView(view)
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_check_name(table)} PARTITION ({', '.join([f"{column} = '{value}'", *rest])}) "
                  f"SELECT * FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        spark.catalog.dropTempView(view)


def table_append(df: DataFrame, table: str) -> None:
    """Append to a catalog table, matching columns by name."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.mode("append").saveAsTable(table)


def table_replace(df: DataFrame, table: str) -> None:
    """Create or replace a managed Parquet table with ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(_check_name(table))


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace a table's rows, with columns matched to the table by name."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(_check_name(table), overwrite=True)


def staged_overwrite(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Rewrite ``table`` from a query that may read it.

    The result is first written to a uniquely named staging table, which cuts
    the dependency on the target; the target is then overwritten from the
    staging table and the staging table is dropped.  If the final step fails,
    the staging table is kept so the computed result is not lost.
    """
    db = table.split(".")[0] + "." if "." in table else ""
    staging = f"{db}_staging_{table.split('.')[-1]}_{run_suffix()}"
    table_replace(df, staging)
    insert_overwrite(spark.table(staging), table)
    drop_table(spark, staging)


def compact_partitions(spark: SparkSession, table: str, location: str, by: list[str]) -> int:
    """Rewrite every partition that has several files as one file; returns how many there were.

    Such partitions are found from the list of files.  Only they are read, shuffled so that
    all rows of one meet in one task, and replaced; all others stay untouched.  The rows
    are first checkpointed to the shared folder, so the rewrite never reads files it is
    replacing.
    """
    scattered = materialize(partition_files(spark, location, by).groupBy(*by).agg(F.count(F.lit(1)).alias("files"))
                            .where(F.col("files") > 1).select(*by))
    found = scattered.count()
    if found:
        rows = materialize(spark.table(table).join(F.broadcast(scattered), by, "left_semi"))
        (rows.repartition(*by).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(location))
        spark.sql(f"REFRESH TABLE {_check_name(table)}")
    return found
