"""Vector groups, ranked search and phrases against brute force, on small made-up tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dockflow.llm import phrases, ranked_search, vector_forest
from tests.llm.conftest import prose


def lower(t):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")


def near_copies(seed: int = 5, size: int = 24) -> list[list[float]]:
    """Random vectors, some of them in groups around a common centre."""
    r = np.random.default_rng(seed)
    centres = r.standard_normal((60, size))
    close = [centres[i] + 0.2 * r.standard_normal(size) for i in range(12) for _ in range(2 + 8 * i)]
    return [v.tolist() for v in [*r.standard_normal((400, size)), *centres, *close]]


def brute_force_groups(vectors: list, least: float) -> tuple[np.ndarray, np.ndarray]:
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    while True:
        joined = np.array([min(group[i], group[row].min(initial=len(x))) for i, row in enumerate(linked)])
        if (joined == group).all():
            return linked.sum(axis=1), group
        group = joined


@pytest.mark.parametrize("slice_rows", [8_192, 20])
def test_vector_groups_equal_brute_force(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(vector_forest.cut_into_cells, "__defaults__", (slice_rows,))
    monkeypatch.setattr(vector_forest.Forest.fit.__func__, "__defaults__", (10, 40))
    vectors = near_copies()
    links, groups = brute_force_groups(vectors, 0.95)
    assert links.max() > 40 and len(set(groups)) > 300
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_forest.near_duplicate_vectors(df).collect()}
    assert len(got) == len(vectors)
    assert [got[i].n_links for i in range(len(vectors))] == links.tolist()
    assert [got[i].component_id for i in range(len(vectors))] == groups.tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [3e200, 0.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]),
            (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [1.0]), (11, [1.0, 0.0, 0.0]), (12, [-1.0, 0.0]), (13, [1e-200, 1e-201])]
    df = spark.createDataFrame([(i, v, 7, "x") for i, v in rows], "vec_id long, embedding array<double>, n_links int, first string")
    out = vector_forest.near_duplicate_vectors(df)
    assert out.columns == ["vec_id", "embedding", "first", "n_links", "component_id"]
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in out.collect())
    assert got == [(1, 2, 1), (2, 2, 1), (3, 1, 3), (3, 1, 3), *((i, 0, i) for i in range(4, 13)), (13, 2, 1)]
    assert vector_forest.near_duplicate_vectors(df.limit(0)).count() == 0


def test_heavy_copies_take_the_other_way_and_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_forest.join_heavy, "__defaults__", (5,))
    df = spark.createDataFrame([(i, [1.0, 2.0] if i % 3 else [float(i), -1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_forest.near_duplicate_vectors(df).collect()}
    assert len(got) == 30 and all(got[i] == (19, 1) for i in range(30) if i % 3)


def brute_force_ranking(docs: list[tuple], query: str, top: int) -> list[tuple]:
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counted = [(i, terms(t)) for i, t in docs]
    n_docs, all_terms = sum(bool(w) for _, w in counted), sum(len(w) for _, w in counted)
    scored = []
    for i, words in counted:
        times, score = Counter(words), 0
        for t in set(terms(query)) & set(words):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in set(w) for _, w in counted) + 1)))
            m = 100 - 50 + 50 * len(words) * n_docs // all_terms
            score += weight * (1_000_000_000 * times[t] // (1000 * times[t] + 20 * m))
        if score > 0:
            scored.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]


def test_ranking_equals_brute_force(spark, odd_texts):
    docs = [(i, t) for i, t in odd_texts if i != 6] + [(100 + i, prose(i % 170, 30 + i % 90)) for i in range(200)]
    queries = [(1, prose(3, 25)), (2, "漢字 ünder übung X"), (3, None), (4, "!"), (5, prose(8)), (5, prose(8)), (6, "the THE the an"), (7, "nowhere")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for pass_chars in (2_000_000, 300):
        for top in (50, 4):
            got = defaultdict(list)
            for r in ranked_search.rank_documents(df, asked, top=top, pass_chars=pass_chars).orderBy("item_id", "rank").collect():
                got[r.item_id].append((r["rank"], r.doc_id, r.score))
            for item, text in queries:
                assert got[item] == brute_force_ranking(docs, text, top)
    assert ranked_search.rank_documents(df.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(df, asked.limit(0)).count() == 0


def test_documents_are_skipped_without_a_change(spark):
    """With small batches, later documents are met with a score to beat."""
    docs = [(i, prose(i % 40, 20 + i % 30)) for i in range(600)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
        asked = spark.createDataFrame([(1, prose(7, 30)), (2, "the an ing er on")], "item_id long, text string")
        got = ranked_search.rank_documents(df, asked, top=7).orderBy("item_id", "rank").collect()
        assert [(r["rank"], r.doc_id, r.score) for r in got] == [
            *brute_force_ranking(docs, prose(7, 30), 7), *brute_force_ranking(docs, "the an ing er on", 7)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def brute_force_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    out = []
    for lang in sorted({x or "und" for x, _ in rows}):
        f = Counter()
        for x, text in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)) if (x or "und") == lang else []:
                words = re.findall(r"[^\x20\x09]+", piece)
                for n in range(1, 5):
                    f.update(zip(*(words[i:] for i in range(n))))
        total = sum(n for p, n in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {longer[i:j] for longer, b in often.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                  if j - i < len(longer) and 100 * b >= 80 * f[longer[i:j]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return out


@pytest.mark.parametrize("chunk_words", [4_000_000, 300])
def test_phrases_equal_brute_force(spark, odd_texts, chunk_words):
    rows = [("en" if i % 3 else None, t) for i, t in odd_texts if i != 9]
    rows += [(lang, "New York, new york\tCity; in the new york city. à la carte\r\nà la carte? x\x00y x\x00y " * 8) for lang in ("fr", None, "und")]
    rows += [("en", "a a a a a a " * 20 + "b\x01 c b c")] * 3 + [("en", t) for i, t in odd_texts if i < 2] * 10
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, score int").repartition(3)
    for top in (2_000, 5):
        found = phrases.mine_phrases(df, min_count=8, top=top, chunk_words=chunk_words)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert [tuple(r) for r in found.orderBy("lang", "rank").collect()] == brute_force_phrases(rows, 8, top)
    assert phrases.mine_phrases(df.limit(0)).count() == 0
    assert phrases.mine_phrases(df.where("text is null")).count() == 0
