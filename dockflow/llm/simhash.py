"""SimHash near-duplicates, found through the anchors of a covering code.

A text's fingerprint has one bit for each bit that is set in over half of its shingles'
hashes.  Two texts are linked if few fingerprint bits differ.

Linked fingerprints must meet without comparing all pairs.  Fingerprints that differ in
at most 4 bits differ in at most 1 bit in one of their three parts.  In each part the
words of a Hamming code are anchors: every value lies within 1 bit of one of them, its
home.  A fingerprint visits all anchors within that radius plus the part's threshold, so
it visits the home of each fingerprint it may be linked to.  Fingerprints are compared
only where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.texts import read_text_table
from dockflow.operators.joins import broadcast_if_small
from dockflow.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# First bit and width of each part of a fingerprint.
PARTS = [(0, 21), (21, 21), (42, 22)]
CODE_BITS = 15  # length of the Hamming code; a part's other bits are anchors as they are
CODE_RADIUS = 1
# Fingerprints of each side that one comparison holds; fuller anchors are cut into slices.
SLICE_ROWS = 8_192
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text; 0 without words.  Only A-Z is lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    ends = ends[width - 1:].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(
            starts[i:i + HASHES_AT_ONCE], ends[i:i + HASHES_AT_ONCE])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def syndromes() -> np.ndarray:
    """Syndrome of every word of the Hamming code's length: the exclusive or of its set positions."""
    words = np.arange(1 << CODE_BITS)
    out = np.zeros(len(words), dtype=np.int64)
    for bit in range(CODE_BITS):
        out ^= (words >> bit & 1) * (bit + 1)
    return out


def steps_to_anchors(width: int, distance: int) -> list[np.ndarray]:
    """For each syndrome, the bit changes of at most ``distance`` bits that lead to an anchor."""
    changes = np.array([sum(1 << b for b in bits) for n in range(distance + 1) for bits in combinations(range(width), n)])
    reached = syndromes()[changes & (1 << CODE_BITS) - 1]
    return [changes[reached == s] for s in range(CODE_BITS + 1)]


def visit_anchors(fingerprints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Every anchor that each fingerprint visits, and whether the anchor is its home.

    The steps come in order of their size, so the first one leads home.
    """
    tables = syndromes()
    anchors, visitors, homes = [], [], []
    for number, (first, width) in enumerate(PARTS):
        values = (fingerprints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        own = tables[values & (1 << CODE_BITS) - 1]
        for syndrome, steps in enumerate(steps_to_anchors(width, CODE_RADIUS + max_bits // len(PARTS))):
            chosen = own == syndrome
            anchors.append(((values[chosen, None] ^ steps) * len(PARTS) + number).ravel())
            visitors.append(np.repeat(fingerprints[chosen], len(steps)))
            homes.append(np.tile(np.arange(len(steps)) == 0, chosen.sum()))
    return pd.DataFrame({"anchor": np.concatenate(anchors), "fingerprint": np.concatenate(visitors).view(np.int64),
                         "home": np.concatenate(homes)})


def links_within(cells: np.ndarray, fingerprints: np.ndarray, homes: np.ndarray, max_bits: int) -> np.ndarray:
    """Rows joined to the rows they are linked to, as the first row of each linked set.

    Rows are ordered by cell, home rows first.  Home rows are compared with all later
    rows of their cell, one distance at a time over all cells at once.  A pair in the
    same set already adds nothing, so a set of n rows costs n links, not n squared.
    """
    root = np.arange(len(cells))
    ends = np.searchsorted(cells, cells, side="right")
    active, distance = np.flatnonzero(homes), 0
    while len(active):
        distance += 1
        active = active[active + distance < ends[active]]
        near = np.bitwise_count(fingerprints[active] ^ fingerprints[active + distance]) <= max_bits
        left = active[near]
        new = left[root[left] != root[left + distance]]
        for a, b in zip(new.tolist(), (new + distance).tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if len(new):
            while (root[root] != root).any():
                root = root[root]
    return root


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints differing in at most ``max_bits`` bits.

    Every such pair is joined directly or through others; a group of near copies yields
    links in proportion to its members.
    """
    if max_bits // len(PARTS) > 2:
        raise ValueError("anchors within reach would be too many: use at most 8 bits")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield visit_anchors(batch["fingerprint"].to_numpy().view(np.uint64), max_bits)

    visits = fingerprints.select("fingerprint").distinct().mapInPandas(visit, "anchor long, fingerprint long, home boolean")
    cells = spread_full_anchors(visits).repartition("cell").sortWithinPartitions("cell", F.col("home").desc())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_cells(batches):
            values = rows["fingerprint"].to_numpy()
            root = links_within(rows["cell"].to_numpy(), values.view(np.uint64), rows["home"].to_numpy(), max_bits)
            linked = values != values[root]
            yield pd.DataFrame({"a": values[linked], "b": values[root][linked]}).drop_duplicates()

    return cells.mapInPandas(compare, "a long, b long")


def spread_full_anchors(visits: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Turn anchors into cells of bounded size.

    An anchor with more than ``slice_rows`` visitors becomes a grid: each home row goes to
    all cells of its own row, each visitor to all cells of its own column, so every home
    row still meets every visitor exactly once.
    """
    full = visits.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > slice_rows)
    full = broadcast_if_small(materialize(full.select("anchor", F.ceil(F.col("n") / slice_rows).cast("int").alias("slices"))))
    joined = visits.join(full, "anchor", "left")
    split = joined.where("slices is not null")
    split = split.union(split.where("home").withColumn("home", F.lit(None).cast("boolean")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: F.when(
        F.col("home").isNull(), F.xxhash64("anchor", own, i)).otherwise(F.xxhash64("anchor", i, own)))
    return joined.where("slices is null").select(F.xxhash64("anchor").alias("cell"), "fingerprint", "home").union(
        split.select(F.explode(places).alias("cell"), "fingerprint", F.col("home").isNull().alias("home")))


def whole_cells(batches: Iterator[pd.DataFrame], rows_at_once: int = 200_000) -> Iterator[pd.DataFrame]:
    """Rows in the order given, cut only between cells."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows_at_once:
            rows = pd.concat(held, ignore_index=True)
            cells = rows["cell"].to_numpy()
            whole = int(np.searchsorted(cells, cells[-1]))
            held, size = [rows.iloc[whole:]], len(rows) - whole
            if whole:
                yield rows.iloc[:whole]
    if size:
        yield pd.concat(held, ignore_index=True)


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Links count through other documents.  Texts without words have fingerprint 0.
    Repeated rows give repeated rows.  Fingerprints and links are written to the shared
    checkpoint folder; only distinct fingerprints are compared.
    """
    printed = materialize(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fingerprint")))
    first = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = materialize(link_fingerprints(printed, max_bits))
    linked = (connected_components(links).withColumnRenamed("node", "fingerprint").join(first, "fingerprint"))
    named = linked.join(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component").select(
        "fingerprint", "component_id")
    groups = first.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, unchanged: the one with the smallest id.

    Documents without an id come after all others, so one stays only if its group has no
    document with an id.  Different texts under one id are separate documents.  Of rows
    that repeat both id and text, one stays.
    """
    keyed = docs.withColumn("_key", F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"),
                                             F.xxhash64(text).alias("text")))
    kept = materialize(near_duplicate_groups(keyed, text, "_key").where("doc_id = component_id")
                       .groupBy(F.col("doc_id").alias("_key")).count())
    once = keyed.join(kept.where("count = 1"), "_key", "left_semi").select(*docs.columns)
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return once
    return once.union(keyed.join(repeated, "_key", "left_semi").dropDuplicates([doc_id, text]).select(*docs.columns))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
