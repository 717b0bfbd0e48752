"""Declared schemas and readers for the lake's input tables.

Schemas are declared, never inferred, so a changed file cannot silently change
column types.  Tables are stored one Parquet dataset per name under a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw records of a message topic: broker coordinates plus binary key and value.
FEED_SCHEMA = ("topic STRING, msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
               "msg_key BINARY, msg_value BINARY")

SCHEMAS = {
    "station_feed": FEED_SCHEMA,
    "later_station_feed": FEED_SCHEMA,
    "person_feed": FEED_SCHEMA,
    "employee_counts": ("company_id BIGINT, employee_count BIGINT, follower_count BIGINT, "
                        "time_recorded TIMESTAMP"),
    "company_industries": "company_id BIGINT, industry STRING",
    "job_skills": "job_id BIGINT, skill_abr STRING",
    "skills": "skill_abr STRING, skill_name STRING",
    "holiday_calendar": "holiday_ymd STRING, holiday_name STRING",
    "station_districts": "stt_id STRING, district STRING",
    "forecast_requests": ("request_id BIGINT, stt_id STRING, district STRING, target_dttm STRING, "
                          "requested_at TIMESTAMP"),
}

# Feed records that one task decodes and sorts, where a feed is spread over more tasks than its scan has.
TASK_RECORDS = 500_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame, by: list[str], min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks.

    By default these are as many as the cluster has cores, or a multiple of that, so that a task
    gets at most about ``TASK_RECORDS`` rows and no core waits for a last few tasks.  A feed stored as a few large row groups scans in a few tasks, and
    decoding JSON in them would leave most cores idle.  Records also take little room in files:
    a task that reads 128 MB holds millions of them, and sorts them in memory to find copies.
    Rows are hashed on ``by`` (a deterministic placement that needs no sort, unlike
    round-robin).  If the scan already has enough tasks, this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    want = min_partitions or cores * max(1, -(-df.count() // (cores * TASK_RECORDS)))
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, *by)
    return df


def read_feed(spark: SparkSession, tables_dir: str, name: str = "station_feed") -> DataFrame:
    """Read a raw message feed with the declared broker-record schema, spread over the cores."""
    return spread(read_table(spark, tables_dir, name), ["msg_partition", "msg_offset"])


def read_csv(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    """Read headed CSV with a declared schema.

    ``multiline`` allows quoted fields that span lines; it makes each file
    unsplittable, so it is opt-in.
    """
    reader = spark.read.schema(schema).option("header", True).option("escape", '"')
    if multiline:
        reader = reader.option("multiLine", True)
    return reader.csv(path)


def inline_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A typed literal relation, possibly empty."""
    return spark.createDataFrame(rows, schema)
