"""Near-duplicate vectors, found through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection.
Vectors close to a split go to both sides, so two similar vectors seldom part, and over
many trees hardly ever part in all of them.  Vectors are compared only within leaves.
Pairs that pass the exact check are joined into groups, and links are then counted
between all members of a group.

The trees are fitted on a bounded sample; every vector is routed and compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.simhash import whole_cells
from dockflow.llm.texts import join_heavy, read_text_table
from dockflow.session import materialize

MIN_COSINE = 0.95
TREES = 10
LEAF_ROWS = 400
# Vectors that the trees are fitted on; with over 16 million vectors leaves grow unless this grows too.
SAMPLE_ROWS = 40_000
SAMPLE_PER_LEAF = 16
# Half the width of the strip around a split whose vectors go to both sides, in
# standard deviations of the projected distance between two barely linked vectors.
OVERLAP = 0.6
# A node whose strip would hold more than this share is dense and stays whole.
MOST_OVERLAP = 0.5
# Vectors of each side that one comparison holds; fuller leaves and groups are cut into slices.
SLICE_ROWS = 8_192
ROWS_AT_ONCE = 512


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def vectors_by_length(column: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of a column's arrays, for each array length."""
    lengths = column.map(len).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, unit_vectors(np.stack(column.to_numpy()[rows]).astype(np.float64))


@dataclass
class Forest:
    """Split values of every tree's nodes, numbered as in a heap; a node without one is a leaf.

    All nodes on one level of a tree share a random direction.
    """

    directions: np.ndarray  # tree, level, dimension
    splits: np.ndarray      # tree, node
    strip: float

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, min_cosine: float, trees: int = TREES,
            leaf_rows: int = LEAF_ROWS) -> Forest:
        """Trees for ``rows`` vectors, with splits at the medians of ``sample``."""
        wanted = math.log2(max(1, rows / leaf_rows))
        possible = math.log2(max(1, len(sample) / SAMPLE_PER_LEAF))
        levels, size = math.ceil(min(wanted, possible)), sample.shape[1]
        directions = np.random.default_rng(size).standard_normal((trees, levels, size))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        strip = OVERLAP * math.sqrt((2 - 2 * min_cosine) / size)
        forest = cls(directions, np.full((trees, 2 << levels), np.nan), strip)
        for tree in range(trees):
            nodes = {1: np.arange(len(sample))}
            for level in range(levels):
                projected, below = sample @ directions[tree, level], {}
                for node, members in nodes.items():
                    values = projected[members]
                    if len(values) < SAMPLE_PER_LEAF:
                        continue
                    middle = np.median(values)
                    if (np.abs(values - middle) < strip).mean() > MOST_OVERLAP:
                        continue
                    forest.splits[tree, node] = middle
                    below |= {2 * node: members[values < middle], 2 * node + 1: members[values >= middle]}
                nodes = below
        return forest

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's position with each leaf it falls into, over all trees."""
        rows, leaves = [], []
        for tree, splits in enumerate(self.splits):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
            for direction in self.directions[tree]:
                split = splits[node]
                beside = (vectors @ direction)[row] - split
                inner = ~np.isnan(split)
                left, right = inner & (beside < self.strip), inner & (beside >= -self.strip)
                row = np.concatenate([row[~inner], row[left], row[right]])
                node = np.concatenate([node[~inner], 2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node * len(self.splits) + tree)
        return np.concatenate(rows), np.concatenate(leaves)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_forests(vectors: DataFrame, min_cosine: float, sample_rows: int = SAMPLE_ROWS) -> dict[int, Forest]:
    """One forest for each vector length found in a sample of at most ``sample_rows`` vectors."""
    rows = vectors.count()
    part = vectors.where(F.pmod(F.xxhash64("key"), F.lit(max(1, rows))) < sample_rows)
    sample = part.select("vector").limit(sample_rows).toPandas()["vector"]
    share = max(1, rows) / max(1, len(sample))
    return {units.shape[1]: Forest.fit(units, round(len(units) * share), min_cosine)
            for _, units in vectors_by_length(sample)}


def route_to_leaves(vectors: DataFrame, forests: dict[int, Forest]) -> DataFrame:
    """Every vector once for each leaf it falls into; vectors of another length never share one."""
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, units in vectors_by_length(batch["vector"]):
                size = units.shape[1]
                found, leaves = forests[size].leaves(units) if size in forests else (np.arange(len(rows)), np.zeros(len(rows), np.int64))
                yield batch.iloc[rows[found]].assign(group=leaves * 65_536 + size)

    return vectors.mapInPandas(route, f"key long, vector {vectors.schema['vector'].dataType.simpleString()}, copies long, group long")


def cut_into_cells(members: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Turn groups into cells of bounded size, in which every pair of members meets once.

    The members of a group with more than ``slice_rows`` are dealt into slices.  There is
    one cell for each pair of slices, and one for each slice alone (``side`` is 0).
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    full = materialize(sizes.where(F.col("n") > slice_rows).select("group", F.ceil(F.col("n") / slice_rows).cast("int").alias("slices")))
    if full.isEmpty():
        return members.withColumn("cell", F.xxhash64("group")).withColumn("side", F.lit(0))
    own = F.pmod(F.xxhash64("key"), F.col("slices")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.struct(
        F.xxhash64("group", F.least(own, other), F.greatest(own, other)).alias("cell"), F.signum(other - own).cast("int").alias("side")))
    one = F.array(F.struct(F.xxhash64("group").alias("cell"), F.lit(0).alias("side")))
    return members.join(F.broadcast(full), "group", "left").withColumn(
        "_cell", F.explode(F.when(F.col("slices").isNull(), one).otherwise(cells))).select(*members.columns, "_cell.*")


def linked_rows(units: np.ndarray, sides: np.ndarray, min_cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """For some rows at a time, which rows of the cell they are linked to."""
    for start in range(0, len(units), ROWS_AT_ONCE):
        some = slice(start, start + ROWS_AT_ONCE)
        linked = units[some] @ units.T >= min_cosine
        own = np.arange(start, min(start + ROWS_AT_ONCE, len(units)))
        if sides[0]:  # a cell of two slices: members of one slice meet elsewhere
            linked &= sides[some, None] != sides
        linked[own - start, own] = False
        yield start, linked


def join_linked(units: np.ndarray, sides: np.ndarray, min_cosine: float) -> np.ndarray:
    """Each row's set as the first row of all that links join, directly or through others."""
    root = np.arange(len(units))
    for start, linked in linked_rows(units, sides, min_cosine):
        for i in np.flatnonzero(linked.any(axis=1)):
            met = root[linked[i]]
            if (met != root[start + i]).any():
                joined = np.unique(np.append(met, root[start + i]))
                root[np.isin(root, joined)] = joined[0]
    return root


def _by_cell(cells: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to each cell's keys, unit vectors, sides and copies."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_cells(batches, 20_000):
            for _, cell in rows.groupby("cell", sort=False):
                for own, units in vectors_by_length(cell["vector"]):
                    if len(own) > 1:
                        part = cell.iloc[own]
                        yield compare(part["key"].to_numpy(), units, part["side"].to_numpy(), part["copies"].to_numpy())

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, schema)


def link_vectors(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Links ``a``, ``b`` that join all linked vectors that share a leaf, directly or through others."""
    def compare(keys, units, sides, copies):
        root = join_linked(units, sides, min_cosine)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": keys[linked], "b": keys[root[linked]]})

    leaves = route_to_leaves(vectors, fit_forests(vectors, min_cosine))
    return _by_cell(cut_into_cells(leaves), compare, "a long, b long")


def count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """For each vector the rows, copies included, that it is linked to within its ``group``."""
    def compare(keys, units, sides, copies):
        counts = [linked @ copies for _, linked in linked_rows(units, sides, min_cosine)]
        return pd.DataFrame({"key": keys, "links": np.concatenate(counts)})

    return _by_cell(cut_into_cells(members), compare, "key long, links long").groupBy("key").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(rows: DataFrame, vector: str = "embedding", row_id: str = "vec_id",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to each row.

    ``n_links`` counts the other rows whose vectors have a cosine of at least ``min_cosine``
    with this one; ``component_id`` is the smallest id that links reach.  Vectors of
    different lengths are not linked.  Vectors that are null, empty or zero or hold null
    or non-finite components have no links and are groups of their own.  Repeated rows
    are linked to each other.  Only distinct vectors are compared.
    """
    results = {"n_links", "component_id"}
    rows = rows.select(*[c for c in rows.columns if c not in results])
    good = rows.where(usable(F.col(vector)))
    vectors = materialize(good.groupBy(F.col(vector).alias("vector")).agg(
        F.min(row_id).alias("first"), F.count(F.lit(1)).alias("copies")).withColumn("key", F.monotonically_increasing_id()))
    links = materialize(link_vectors(vectors.select("key", "vector", "copies"), min_cosine))
    grouped = materialize(vectors.join(connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("group")), "key"))
    counts = count_links(grouped.select("key", "vector", "copies", "group"), min_cosine)
    named = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    linked = grouped.select("key", "group").join(named, "group").join(counts, "key").select("key", "component_id", "links")
    found = vectors.join(linked, "key", "left").select(
        F.col("vector").alias("_vector"), "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"))
    joined = join_heavy(good.withColumn("_vector", F.col(vector)), found, "_vector", "copies").drop("_vector", "copies")
    alone = rows.where(~usable(F.col(vector)))
    return joined.unionByName(alone.select("*", F.lit(0).cast("long").alias("n_links"), F.col(row_id).alias("component_id")))


def near_duplicate_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of links and group of every vector, and whether it stays as its group's only one."""
    vectors = read_text_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return near_duplicate_vectors(vectors).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
