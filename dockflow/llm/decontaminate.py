"""Benchmark decontamination: which documents quote which test items.

The test strings are windows of consecutive benchmark words.  A Wu-Manber search
runs over each document's words: a shift table over pairs of adjacent words skips
positions where no window can end, the last pair selects a bucket of candidate
windows, their first pair narrows it, and a direct comparison confirms.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.texts import read_text_table
from dockflow.session import materialize

WINDOW_WORDS = 10
# Benchmark text searched in one pass over the documents.  Its tables go to every
# task, so a larger benchmark is split into blocks, each with a pass of its own.
BLOCK_CHARS = 2_000_000

# A-Z to lower case; every other ASCII character that is no letter or digit to a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c >= 128 else 32
                   for c in range(256))
MORE = "_found_by_next_block"
FOUND = "n_words bigint, hit_words array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for test strings that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, length), length - end)
            self.buckets[window[-self.block:]][window[:self.block]].append((window, items))
        self.buckets = {last: dict(firsts) for last, firsts in self.buckets.items()}

    def matches(self, words: list[bytes]):
        """Start and items of every occurrence of a test string in ``words``."""
        length, block, skip = self.length, self.block, self.length - self.block + 1
        end, shift = length, self.shift
        while end <= len(words):
            pair = tuple(words[end - block:end])
            step = shift.get(pair, skip)
            if step:
                end += step
                continue
            start = end - length
            for window, items in self.buckets[pair].get(tuple(words[start:start + block]), ()):
                if tuple(words[start:end]) == window:
                    yield start, items
            end += 1


def build_searches(items: list[tuple[str | None, str]], window_words: int) -> list[WindowSearch]:
    """One search per window length: an item shorter than a window is one window itself."""
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[start:start + length])].update([item] if item is not None else [])
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def search_text(text: str | None, searches: list[WindowSearch]) -> tuple[int, list[int], list[str]]:
    """Number of words, positions of words inside an occurrence, and the items found."""
    words, hit, items = words_of(text), set(), set()
    for search in searches:
        for start, found in search.matches(words):
            hit.update(range(start, start + search.length))
            items |= found
    return len(words), sorted(hit), sorted(items)


def _search(items: Broadcast, window_words: int):
    """Search function for one block of items; each task builds the tables once."""
    built: list[list[WindowSearch]] = []

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(build_searches(items.value, window_words))
        return pd.DataFrame([search_text(t, built[0]) for t in texts], columns=["n_words", "hit_words", "items"])

    return search


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "found",
                         window_words: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``found``: word count, positions of words quoted from ``benchmark``, and the items' ids.

    ``benchmark`` has ``item_id`` and ``text``.  Items without words are ignored;
    an item without an id marks words but is not listed.  A null text has no words.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in mine])
        searched = docs.withColumn(MORE if block else found, _search(shared, window_words)(F.col(text)))
        if blocks == 1:
            return searched
        # Each pass is written before the next block is sent, so no task holds more than one block.
        docs = materialize(add_findings(searched, found) if block else searched)
        shared.unpersist()
    return docs


def add_findings(docs: DataFrame, found: str) -> DataFrame:
    """Merge what the last pass found into ``found``."""
    merged = lambda part: F.array_sort(F.array_union(F.col(found)[part], F.col(MORE)[part])).alias(part)
    return docs.withColumn(found, F.struct(F.col(found)["n_words"].alias("n_words"), merged("hit_words"), merged("items"))).drop(MORE)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that quote no benchmark item, unchanged."""
    found = "_benchmark_words"
    return find_benchmark_words(docs, benchmark, text, found).where(
        F.size(F.col(found)["hit_words"]) == 0).drop(found)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those quoted from the benchmark, and a digest of the quoted items."""
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    found = F.col("found")
    n_hit = F.size(found["hit_words"]).cast("long")
    return find_benchmark_words(docs, read_text_table(spark, tables_dir, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), n_hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
