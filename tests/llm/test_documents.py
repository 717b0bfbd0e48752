"""Quality rules, repeated passages, near duplicates and benchmark quotes against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from dockflow.llm import decontaminate, line_chunks, quality, simhash
from tests.llm.conftest import prose


def lower(t):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")


def test_quality_measures_equal_brute_force(spark, odd_docs, odd_texts):
    repeated = " ".join([prose(3, 12)] * 3)
    rows = [*odd_texts, (20, repeated), (21, "#a\n#a\n \nb | c\n#a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.quality for r in quality.measure_quality(docs, [0.0] * 64).collect()}
    for i, t in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        hit = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(hit))
        assert q.base_failed == (len(words) < 20 or 100 * len(hit) > 30 * len(words)) and q.kept == (not q.base_failed)


def test_junk_unlike_trusted_text_is_rejected(spark):
    text = lambda i: " ".join(random.Random(i).choices(prose(0, 60).split(), k=300))
    rows = [(i, text(i)) for i in range(80)] + [(100 + i, text(i).upper().replace(" ", "!! ")) for i in range(20)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in quality.keep_good_documents(docs, labels).collect()) == list(range(80))
    assert quality.keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_junk_of_the_same_words_is_rejected_in_a_varied_corpus(spark):
    """Documents that differ from the rest only in their word pairs; all are made up."""
    def text(seed, step):
        r, at, words = random.Random(seed), seed, []
        for _ in range(200):
            at = (at * step + r.randrange(8)) % 1009
            words.append(f"w{at}")
        return " ".join(words)

    rows = [(i, text(i, 7)) for i in range(600)] + [(1000 + i, text(i, 11)) for i in range(40)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in quality.keep_good_documents(docs, labels).collect()) == list(range(600))


def test_shared_passages_stay_in_their_first_document_only(spark, odd_docs, no_docs):
    passage = prose(77, 90)
    rows = [(i, f"{prose(i)} {passage} {prose(500 + i)}") for i in range(30)] + [(50 + i, prose(900 + i)) for i in range(10)]
    out = {r.doc_id: r for r in line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0].text == rows[0][1] and all(out[50 + i].text == rows[30 + i][1] for i in range(10))
    for i in range(1, 30):
        assert out[i].n_removed >= 100 and len(out[i].text) + out[i].n_removed == len(rows[i][1])
        assert out[i].text.startswith(prose(i)[:100]) and out[i].text.endswith(prose(500 + i)[-100:])
    named = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_removed int")  # a clashing name
    assert {r.doc_id: r.n_removed for r in line_chunks.remove_repeated_passages(named).collect()} == {i: r.n_removed for i, r in out.items()}
    assert {r.n_removed for r in line_chunks.drop_repeated_passages(named).collect()} == {7}
    kept = line_chunks.drop_repeated_passages(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7, 8, 9]  # 1 is a copy of 0
    assert line_chunks.drop_repeated_passages(no_docs).count() == 0


def test_any_two_neighbouring_lines_share_a_chunk(spark):
    lines = [f"Sentence {i} of an invented report, " for i in range(200)]
    chunks = spark.createDataFrame([("".join(lines),)], "t string").select(line_chunks.chunks_of(F.col("t"))).first()[0]
    together = {i for c in chunks for i in range(c["first"], c["first"] + c["size"] - 1)}
    assert together == set(range(1, 200))
    # A passage of whole lines goes but for its outermost lines, and nothing else does.
    rows = [(i, f"{prose(i)}. {''.join(lines)}{prose(50 + i)}") for i in range(2)]
    out = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").first()
    assert not any(line in out.text for line in lines[8:-8])
    assert out.text.startswith(prose(1)[:-20]) and out.text.endswith(prose(51)[20:])


def without_repeats(rows):
    """The texts of ``rows`` without chunks that a smaller id has, worked out document by document."""
    def chunks(text):
        lines = re.findall(r"(?s).+?(?:\n|[.!?,;:] |$(?!\n))", text) or [""]
        hashes = [xxhash.xxh64_intdigest(line.rstrip(" ").encode(), seed=42) for line in lines]
        turned = [(h << 1 | h >> 63) & (1 << 64) - 1 for h in hashes]
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        bounds = [i for i in range(len(lines)) if i in (0, len(lines) - 1) or signed(hashes[i] ^ turned[i - 1]) % 3]
        return lines, [(a, b + 1) for a, b in zip(bounds, bounds[1:]) if len("".join(lines[a:b + 1])) >= 40]

    owners, left = {}, {}
    same = lambda lines, a, b: tuple(line.rstrip(" ") for line in lines[a:b])
    for doc_id, text in sorted(rows):
        lines, found = chunks(text)
        cut = {i for a, b in found if owners.setdefault(same(lines, a, b), doc_id) != doc_id for i in range(a, b)}
        left[doc_id] = "".join(line for i, line in enumerate(lines) if i not in cut)
    return left


def test_line_dedup_equals_brute_force(spark):
    clause = lambda i: f"{prose(i, 4 + i % 5)}{['. ', ', ', chr(10), '! '][i % 4]}"
    rows = [(d, "".join(clause((d * 7 + i * (1 + d % 3)) % 90) for i in range(d % 40))) for d in range(120)]
    got = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(rows)
    assert sum(len(t) for _, t in rows) > 1.2 * got.selectExpr("sum(length(text))").first()[0]


def test_documents_that_quote_much_keep_their_own_passages(spark):
    quoted, own = prose(70, 4000), prose(71, 100)
    rows = [(1, quoted), (2, f"{own} {quoted}"), (3, quoted + " ok.")]
    out = {r.doc_id: r.text for r in line_chunks.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(out) == [1, 2] and out[1] == quoted
    assert out[2].startswith(own[:-20]) and 2 * len(out[2]) < len(rows[1][1])  # more than half was quoted


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_odd_groups(odd_docs, odd_texts, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert all(got[i].fingerprint % 2 ** 64 == fingerprint(t) for i, t in odd_texts if i != 6)
    assert [got[i].component_id for i in range(6)] == [0, 0, 2, 2, 2, 5]
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_one_of_each_group_stays_with_missing_and_repeated_ids(spark):
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (3, prose(3)), (3, prose(3)), (3, prose(4)),
            (5, prose(4)), (6, prose(5)), (None, prose(5)), (7, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in simhash.keep_one_of_each_group(docs).collect()), key=str)
    assert got == sorted([(None, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4)), (6, prose(5))], key=str)


def test_links_join_everything_within_reach(spark, monkeypatch):
    """Chains, clusters and full anchors give the components of all pairs."""
    r = random.Random(3)
    prints = [r.getrandbits(64) for _ in range(150)]
    for start in prints[:40]:
        for _ in range(8):
            start ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 5)))
            prints.append(start)
    centre = prints[0]
    prints += [centre ^ sum(1 << b for b in r.sample(range(64), 2)) for _ in range(300)]
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    signed = lambda p: p - 2 ** 64 if p >= 2 ** 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    for slice_rows in (8192, 40):
        monkeypatch.setattr(simhash.spread_full_anchors, "__defaults__", (slice_rows,))
        links = simhash.link_fingerprints(df)
        named = {x.node % 2 ** 64: x.component for x in simhash.connected_components(links).collect()}
        for p in set(prints):
            for q in prints[:60]:
                assert (named.get(p, signed(p)) == named.get(q, signed(q))) == (root(p) == root(q))


def test_benchmark_words_equal_brute_force(spark, odd_docs, odd_texts, no_docs):
    items = [(1, prose(8)[:150]), (1, prose(8)[:150]), (2, "漢字 😀"), (3, None), (4, "!"), (10, "x"), (None, prose(9)[20:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, t in items:
        w = words(t)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update([] if item is None else [str(item)])
    for block_chars in (2_000_000, 60):
        got = {r.doc_id: r.found for r in decontaminate.find_benchmark_words(odd_docs, benchmark, block_chars=block_chars).collect()}
        for doc, t in odd_texts:
            w, hit, found = words(t), set(), set()
            for n in {len(k) for k in windows}:
                for i in range(len(w) - n + 1):
                    if tuple(w[i:i + n]) in windows:
                        hit |= set(range(i, i + n))
                        found |= windows[tuple(w[i:i + n])]
            assert (got[doc].n_words, got[doc].hit_words, got[doc].items) == (len(w), sorted(hit), sorted(found))
    assert decontaminate.drop_contaminated(no_docs, benchmark).count() == 0
    assert decontaminate.drop_contaminated(odd_docs, benchmark.limit(0)).columns == odd_docs.columns
