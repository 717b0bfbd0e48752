"""Ranked lexical search: the best documents for each query, by exact term scores.

The documents are indexed in blocks.  A block keeps a list of documents and impacts (the
share of the score) for each query term, and the greatest impact of each list.  For pairs
of terms that a query weighs alike it also intersects their lists and keeps the greatest
joint impact.  Two terms that seldom meet in one document have a joint bound far below the
sum of their own bounds.

A query reads its pairs from the greatest bound to the least.  As soon as the bounds still
to come add up to less than the score it needs, no further document can enter, and only
documents that may still reach that score are completed.  Skipped documents can't be among
the best, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.decontaminate import words_of
from dockflow.llm.texts import read_text_table
from dockflow.session import materialize

TOP = 50
# Query text searched in one pass over the documents.  Its terms go to every task, so more
# queries than that take several passes.
PASS_CHARS = 2_000_000
LAST_ID = 2 ** 63 - 1  # stands for a missing document id, which ranks last


def term_weight(documents: int, with_term: int) -> int:
    """How much a term counts that ``with_term`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def pair_terms(terms: list[int], weights: np.ndarray) -> list[tuple[int, ...]]:
    """A query's terms in pairs of neighbours by weight; the last may be alone."""
    ordered = sorted(terms, key=lambda t: (-weights[t], t))
    return [tuple(ordered[i:i + 2]) for i in range(0, len(ordered), 2)]


class BlockIndex:
    """Lists of one block of documents, and the bounds of terms and pairs of terms."""

    def __init__(self, block: pd.DataFrame, weights: np.ndarray, documents: int, all_terms: int, pairs: set[tuple[int, ...]]):
        self.ids = block["doc_id"].to_numpy()
        sizes = block["terms"].map(len).to_numpy()
        terms, times = np.concatenate(block["terms"].to_numpy()), np.concatenate(block["times"].to_numpy()).astype(np.int64)
        length = 50 + 50 * block["n_terms"].to_numpy().astype(np.int64) * documents // all_terms
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, sizes)))
        order = np.argsort(terms, kind="stable")
        ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.docs, self.impacts, self.ends = np.repeat(np.arange(len(sizes)), sizes)[order], impacts[order], ends
        self.bounds = {pair: self.bound(pair) for pair in pairs}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.docs[part], self.impacts[part]

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that the terms of ``pair`` add to one document's score."""
        lists = [self.postings(term) for term in pair]
        most = max((int(impacts.max()) for _, impacts in lists if len(impacts)), default=0)
        if len(lists) == 2:
            _, first, second = np.intersect1d(lists[0][0], lists[1][0], assume_unique=True, return_indices=True)
            if len(first):
                most = max(most, int((lists[0][1][first] + lists[1][1][second]).max()))
        return most

    def search(self, pairs: list[tuple[int, ...]], needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that score ``needed`` or more."""
        pairs = sorted((p for p in pairs if self.bounds[p]), key=lambda p: -self.bounds[p])
        to_come = np.cumsum([0, *(self.bounds[p] for p in reversed(pairs))])[::-1]
        scores, read = np.zeros(len(self.ids), dtype=np.int64), 0
        while read < len(pairs) and to_come[read] >= needed:
            for docs, impacts in map(self.postings, pairs[read]):
                scores[docs] += impacts
            read += 1
        found = np.flatnonzero(scores + to_come[read] >= needed) if read else np.zeros(0, dtype=np.int64)
        scores = scores[found]
        for number in range(read, len(pairs)):
            for docs, impacts in map(self.postings, pairs[number]):
                if len(docs):
                    at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores += np.where(docs[at] == found, impacts[at], 0)
            near = scores + to_come[number + 1] >= needed
            found, scores = found[near], scores[near]
        enough = scores >= needed
        return scores[enough], self.ids[found[enough]]


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and the terms of ``vocabulary`` in it with their times."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                rows.append((doc_id, len(words), list(counts), list(counts.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "terms", "times"])

    return docs.mapInPandas(index, "doc_id long, n_terms long, terms array<int>, times array<int>")


def _search_pass(docs: DataFrame, queries: list[tuple[int, str]], top: int) -> DataFrame:
    """The best documents that each task finds for each query."""
    wanted = [(number, set(words_of(text))) for number, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in wanted))))}
    index = materialize(index_documents(docs, vocabulary))
    documents, all_terms = index.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    with_term = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        with_term[term] = count
    weights = np.array([term_weight(documents, int(n)) for n in with_term], dtype=np.int64)
    plans = [(number, pair_terms([vocabulary[t] for t in terms], weights)) for number, terms in wanted]
    shared = docs.sparkSession.sparkContext.broadcast((weights, plans))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, plans = shared.value
        pairs = {pair for _, query in plans for pair in query}
        best = {number: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for number, _ in plans}
        for batch in batches:
            block = BlockIndex(batch, weights, documents, all_terms, pairs)
            for number, query in plans:
                scores, ids = best[number]
                more, found = block.search(query, int(scores[-1]) if len(scores) == top else 1)
                if len(more):
                    scores, ids = np.append(scores, more), np.append(ids, found)
                    order = np.lexsort((ids, -scores))[:top]
                    best[number] = scores[order], ids[order]
        for number, (scores, ids) in best.items():
            yield pd.DataFrame({"query": number, "doc_id": ids, "score": scores})

    return index.where(F.size("terms") > 0).mapInPandas(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   query_text: str = "text", query_id: str = "item_id", top: int = TOP,
                   pass_chars: int = PASS_CHARS) -> DataFrame:
    """The ``top`` documents for each query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of other characters than ASCII, with A-Z
    lower-cased.  Only documents with a score above 0 are listed, equal scores by ascending
    id.  Null texts and texts without terms match nothing.  Documents that share an id are
    ranked each on its own, those without one come last.  A query that repeats id and text
    is answered once; different texts under one id are separate queries.
    """
    docs = docs.select(F.coalesce(F.col(doc_id), F.lit(LAST_ID)).alias("doc_id"), F.col(text).alias("text"))
    asked = materialize(queries.where(F.length(query_text) > 0).select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
                        .distinct().withColumn("query", F.monotonically_increasing_id()))
    passes = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / pass_chars))
    found = None
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).select("query", "text").collect()
        part = _search_pass(docs, [tuple(r) for r in block], top)
        part = materialize(part) if passes > 1 else part
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(asked.select("query", F.col("id").alias(query_id)), "query").select(
        query_id, "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")


def ranked_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(read_text_table(spark, tables_dir, "documents", "doc_id", "text"),
                          read_text_table(spark, tables_dir, "benchmark", "item_id", "text"))
