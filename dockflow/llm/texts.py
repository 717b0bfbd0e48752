"""What the text operators share: table reads, span lists and their digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.joins import broadcast_if_small
from dockflow.session import materialize
from dockflow.sources.tables import table_path

# Spans found in a text: code points, end exclusive.  ``base`` marks the spans
# of the fixed patterns, as opposed to those an operator's own method adds.
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("base", T.BooleanType()),
]))


def read_text_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One input table, with only ``columns`` if any are named."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def join_heavy(rows: DataFrame, values: DataFrame, key: str, weight: str, heavy: int = 10_000) -> DataFrame:
    """Join ``rows`` to the one row that ``values`` has for each ``key``.

    ``weight`` is the number of rows with that key.  Keys with over ``heavy`` rows would
    gather in one task each.  There are few of them, so their values go to the rows instead.
    """
    values = materialize(values)
    frequent = values.where(F.col(weight) > heavy)
    if frequent.isEmpty():
        return rows.join(values, key)
    frequent = broadcast_if_small(frequent)
    return rows.join(frequent, key).unionByName(
        rows.join(frequent, key, "left_anti").join(values.where(F.col(weight) <= heavy), key))


def count_spans(spans: Column, kind: str) -> Column:
    """Number of base spans of one kind, as a long."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def base_digest(spans: Column) -> Column:
    """Lowercase hex SHA-256 of the base spans' text."""
    return F.sha2(span_text(F.filter(spans, lambda s: s["base"])), 256)
