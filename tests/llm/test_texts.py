"""Page text, preference pairs, token ids and language model scores."""

from __future__ import annotations

import math
import os
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockflow.llm import bpe, html_text, preferences, recurrent_lm
from tests.llm.conftest import prose

HELD_OUT_ID = next(i for i in range(1000) if zlib.crc32(str(i).encode()) % 10 == 0)
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
      <div class="ad">Buy this, now. It is good.</div><article><h1>A &amp; B</h1><p>{prose(1)}<br>more</p><p>Short.
      <script>var x = "</p>";</script></article><section id=comments><p>{prose(2)}</p></section><footer>c</footer></body></html>"""
    assert html_text.main_text(page) == f"A & B\n\n{prose(1)} more\n\nShort."
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<nav>x</nav>", "<!-- x")] == [""] * 5
    assert html_text.main_text("plain <b>text</b>, no tags") == "plain text, no tags"


def test_wrappers_named_after_their_sidebar_keep_the_article():
    text, lead, thread = prose(1), prose(2), prose(3, 400)
    aside = "<div class=sidebar><p>Side text, short.</p></div><div class=comments><article><p>" + thread + "</p></article></div>"
    for start, end in (('<div class="page with-sidebar">', "</div>"), ('<form id="aspnetForm">', "</form>")):
        assert html_text.main_text(f"<body>{start}<article><p>{text}</p></article>{aside}{end}</body>") == text
        assert html_text.main_text(f"<body>{start}<div><p>{text}</p></div><nav>Home</nav>{end}<footer>c</footer></body>") == text
    page = f"<body><div><p>{lead}</p><section><p>{text}</p><p>{thread}</p></section></div><div class=comments><p>{thread}</p></div></body>"
    assert html_text.main_text(page) == f"{lead}\n\n{text}\n\n{thread}"


def test_the_article_is_found_without_names_or_article_tags():
    page = f"""<body><ul><li><a href=x>Home</a><li><a href=y>More</a></ul><div>Buy this.</div><div><h1>A title</h1><p>{prose(1)}</p>
      <p>Let <math><mi>x</mi></math> be it.</p><p>{prose(2)}</p></div><footer>c</footer></body>"""
    assert html_text.main_text(page) == f"A title\n\n{prose(1)}\n\nLet x be it.\n\n{prose(2)}"


@pytest.mark.parametrize("piece", ["<a ", '<p x="', '<p x=">', "<!-- ", "<div>"])
def test_broken_markup_takes_linear_time(piece):
    start = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_preference_pairs_share_their_prompt_once(spark):
    turn = lambda role, text: {"role": role, "text": text}  # made-up chat turns
    start = [turn("user", "hi"), turn("assistant", "hello")]
    rows = [(1, [*start, turn("user", "a"), turn("assistant", "good")], [*start, turn("user", "a"), turn("assistant", "bad")]),
            (2, start, start), (3, None, start), (4, start, start[:1])]
    kind = "array<struct<role:string,text:string>>"
    out = {r.id: r for r in preferences.format_preferences(spark.createDataFrame(
        [(*r, "mine", 9) for r in rows], f"id int, chosen {kind}, rejected {kind}, prompt string, n_prompt_turns int")).collect()}
    assert [out[i].n_prompt_turns for i in (1, 2, 3, 4)] == [3, 2, 0, 1]
    assert out[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\na<|end|>\n"
    assert [out[1].chosen[s.start:s.end] for s in out[1].chosen_spans] == ["good<|end|>"]
    assert [out[1].rejected[s.start:s.end] for s in out[1].rejected_spans] == ["bad<|end|>"]
    assert (out[2].chosen, out[2].rejected, out[3].prompt, out[4].rejected) == ("", "", "", "")


def test_conversations_keep_turn_order_and_drop_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None)]
    turns = preferences.conversations_of(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first().turns
    assert [(t.role, t.text) for t in turns] == [("user", ""), ("user", "a"), ("assistant", "b")]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_token_ids_equal_the_tokenizers_library(odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    docs = odd_docs.union(odd_docs.limit(1).withColumn("text", F.lit("a <|endoftext|>b's\n\n  c")))
    for r in bpe.decode_texts(bpe.encode_texts(docs, TOKENIZER), TOKENIZER).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.decoded == (r.text or "")


def test_word_scores_are_exact_and_the_model_beats_them(spark, tmp_path):
    rows = [(i, prose(i % 40, 200)) for i in range(300)] + [(1000, None), (1001, ""), (1002, "unseen")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in recurrent_lm.language_model_report(spark, str(tmp_path)).collect()}
    held_out = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not held_out(i) for w in [*(t or "").lower().split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    for i, t in rows:
        words = [*(t or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score)
    new = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


@pytest.mark.parametrize("ids", [[HELD_OUT_ID], range(30)])
def test_odd_training_sets(spark, tmp_path, ids):
    """No training document at all, or an end that is rarer than the learned words: equal texts score alike."""
    text = " ".join(f"w{i}" for i in range(3000)) * 2
    spark.createDataFrame([(i, text) for i in ids], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = recurrent_lm.language_model_report(spark, str(tmp_path)).collect()
    assert len(got) == len(ids) and all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in got)
    assert max(r.score for r in got) == pytest.approx(min(r.score for r in got), rel=1e-4)
    assert (got[0].train_tokens == got[0].n_known == 0) == (len(ids) == 1)
