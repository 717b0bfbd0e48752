"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Rows are counted in every task and only the counts are gathered; beyond the
    bound the plain frame is returned and Spark shuffles both sides of the join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_stored(rows: DataFrame, stored: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join with rows read back from a table, by sorting both sides.

    Columns that repeat their values are many times smaller in Parquet files than as rows.
    From the size of the files Spark would take a large table for a small one, and send all its
    rows through the driver to every task.
    """
    return rows.join(stored.hint("merge"), keys, how)


def distinct_mapping(mapping: DataFrame, key: str) -> DataFrame:
    """Collapse exact repeats of a key-to-attribute mapping.

    Aggregating rather than ``distinct()`` keeps one row per key even when the
    data breaks the one-attribute-per-key promise; the smallest value wins.
    """
    others = [c for c in mapping.columns if c != key]
    return mapping.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.min(c).alias(c) for c in others])
