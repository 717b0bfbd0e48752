"""Secrets and personal data against plain regular expressions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from dockflow.llm import personal_data, secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Made-up credentials and personal data.
PIECES = ["token", "Secret", "=", ": ", '"', "abcdef12", "AKIA", "ABCDEFGH12345678", "0123456789abcdef01234567", " ", "\n", "é",
          "a@b", ".c", "1.2.3.4", "4111111111111111", "+49 170 123 45", "67", "-", "."]


def texts(n):
    r = random.Random(4)
    return ["".join(r.choices(PIECES, k=r.randint(1, 25))) for _ in range(n)]


def test_base_secrets_equal_plain_patterns():
    for t in texts(5000):
        want = {("assign", *m.span()) for m in ASSIGN.finditer(t) if len(m[2]) >= 6}
        want |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20}
        want |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24}
        assert {(s["kind"], s["start"], s["end"]) for s in secret_scan.secrets_in(t) if s["base"]} == want


def test_lexer_follows_names_to_literals():
    found = lambda t: [t[a:b] for a, b in sorted(secret_scan.named_secrets(t))]
    assert found('K = "abC9xkk2e"\ndb_password = K') == ["abC9xkk2e"]  # made-up credentials
    assert found('{"dbPass": "hunter2!x9", "title": "hunter2!x9y"}') == ["hunter2!x9"]
    assert found("password: str = 'hunter2!x9'") == found('const apiSecret: string = "hunter2!x9"') == ["hunter2!x9"]
    assert found('<add key="dbPassword" value="hunter2!x9"/>') == ["hunter2!x9"]
    assert found('passphrase = "Correct horse, battery 9"\npassword: "please enter your password"') == ["Correct horse, battery 9"]
    assert found("private_key = '" + "aB3+" * 2000 + "'") == ["aB3+" * 2000]
    assert found("password = ${VAULT}\ncolour: blue\nsecret: meeting") == []


def test_base_personal_data_equals_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for t in texts(5000):
        want = {("email", *m.span()) for m in email.finditer(t)}
        want |= {("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t)
                 if all(int(p) <= 255 for p in m[0].split("."))}
        want |= {("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15}
        want |= {("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t)
                 if 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and personal_data.luhn(d)}
        assert set(personal_data.base_spans(t)) == want


def test_labelers_agree_on_reliable_candidates(spark, no_docs):
    """Made-up numbers: those called phone numbers are kept, those called part numbers are not."""
    rows = [(i, f"call my phone 281 555 {1000 + i}") for i in range(60)] + [(100 + i, f"order part 011 111 {1111}") for i in range(60)]
    spans = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(r.spans) == (r.doc_id < 100) for r in spans)
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_reliabilities_keep_the_direction_of_the_votes():
    """Most made-up candidates pass their checks, or fail them: either way, those that pass are the likelier ones."""
    for passing, failing in ((900, 20), (20, 900)):
        patterns = [(kind, vote + "0" + context, "2_nn", n if context == "0" else n // 10) for kind in ("card", "phone", "iban", "local_phone")
                    for vote, n in (("+", passing), ("-", failing)) for context in "0+"]
        odds = dict(zip([p[:2] for p in patterns], personal_data.judge_patterns(patterns)))
        for kind in ("card", "phone", "iban", "local_phone"):
            assert odds[kind, "+00"] > odds[kind, "-00"] and odds[kind, "+0+"] > max(0, odds[kind, "-0+"])


def test_planted_loose_candidates_are_found_whole(spark):
    long_name = "x" * 50 + ".y"  # made-up personal data
    planted = [f"mail {long_name} [at] example [dot] com", "account DE89 3704 0044 0532 0130 00", "ssn 219-09-9999", "call 281 555 0134"]
    rows = [(i, f"Some words. {planted[i % 4]}, and more.") for i in range(80)] + [(100 + i, f"order version 000-00-{1000 + i} x") for i in range(80)]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(got[i]) == 1 for i in range(80)) and not any(got[100 + i] for i in range(80))
    assert got[0][0].end - got[0][0].start == len(planted[0]) - 5


def test_odd_texts_have_defined_spans(odd_docs):
    for found in (odd_docs.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("spans")),
                  personal_data.find_personal_data(odd_docs)):
        spans = [r.spans for r in found.orderBy("doc_id").collect()]
        assert spans[:9] == [[]] * 9 and [s.kind for s in spans[9]] in ([], ["hex"])  # the long run of a's is long hex
