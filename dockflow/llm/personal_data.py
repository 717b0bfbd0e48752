"""Personal data finder trained by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; those spans always stay.  Looser patterns propose further candidates.
No labelled spans are needed to judge them: several labelers (format checks, word
lists, the words before a candidate) vote for, against or abstain.
Expectation-maximisation estimates how reliable each labeler is for each kind of
candidate.  A labeler is never taken to be worse than chance, so a vote for personal
data always counts as one.  The resulting probabilities train a logistic classifier,
which also sees the form of a candidate and what stands around it, and decides which
candidates are personal data.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.texts import base_digest, count_spans, read_text_table, span_text
from dockflow.session import materialize

BASE_KINDS = ["email", "ip", "card", "phone"]
LOOSE_KINDS = ["written_email", "local_phone", "national_id", "iban", "person"]
KINDS = BASE_KINDS + LOOSE_KINDS

# Base patterns.  Possessive repeats keep long runs linear without changing a match.
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser candidates, judged by the classifier.
LOOSE = {
    "written_email": re.compile(r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?: ?[\[(]dot[\])] ?[\w-]++)+", re.A),
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])", re.A),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", re.A),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.A),
    "person": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señora?|Mme)\.? [A-Z]\w++(?: [A-Z]\w++)?"),
}

# Gazetteers: top-level domains, country codes of account numbers, given names.
TOP_DOMAINS = frozenset("com org net edu gov io de fr es uk eu info co us ch at it nl be".split())
IBAN_COUNTRIES = frozenset("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())
GIVEN_NAMES = frozenset("""Anna Maria James John Robert Michael David Mary Patricia Linda Thomas Peter Hans Klaus
    Sabine Ursula Jean Pierre Marie Sophie Carlos Juan Carmen Lucia Jose Ana Laura Paul Daniel Sarah""".split())

# Words before a candidate that speak for or against personal data.
CONTEXT_FOR = re.compile(r"\b(?:call|phone|tel|mobile|contact|mail|email|reach|ssn|social|iban|account|name|born|"
                         r"patient|customer|telefon|konto|correo|courriel)\b", re.I)
CONTEXT_AGAINST = re.compile(r"\b(?:version|isbn|order|invoice|serial|part|example|sample|model|page)\b", re.I)
CONTEXT_CHARS = 40

VOTERS = ["format", "gazetteer", "context"]
CANDIDATES = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("base", T.BooleanType()),
    T.StructField("votes", T.StringType()), T.StructField("form", T.StringType()),
]))
MIN_RELIABILITY, MAX_RELIABILITY = 0.6, 0.98
LEAST_SHARE = 0.2  # of either class among the candidates of a kind


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long words stay linear."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_NAME_CHARS:
            start -= 1
        done = max(done, at)
        if start < at and (domain := EMAIL_DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(done, at + 1))
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed patterns; a match that fails its check is dropped."""
    found = [("email", *span) for span in email_spans(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def format_vote(kind: str, found: str) -> int:
    """1 if the candidate passes its kind's strict format check, -1 if not."""
    digits = "".join(filter(str.isdigit, found))
    if kind == "iban":
        code = found.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else -1
    if kind == "national_id":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" else 1
    if kind in ("local_phone", "phone"):
        return 1 if len(set(digits)) > 2 and digits[-10:-9] not in ("0", "1") else -1
    if kind == "card":
        return 1 if digits[0] in "3456" else -1
    return 0


def gazetteer_vote(kind: str, found: str) -> int:
    """1 if a word list knows the candidate's telling part, -1 if it should but does not."""
    if kind in ("email", "written_email"):
        return 1 if re.split(r"\W+", found.rstrip(")]"))[-1].lower() in TOP_DOMAINS else -1
    if kind == "iban":
        return 1 if found[:2] in IBAN_COUNTRIES else -1
    if kind == "person":
        return 1 if GIVEN_NAMES & set(found.split()[1:]) else 0
    return 0


def context_vote(before: str) -> int:
    """Votes by the words that stand before a candidate."""
    return bool(CONTEXT_FOR.search(before)) - bool(CONTEXT_AGAINST.search(before))


def form_of(text: str, start: int, end: int) -> str:
    """The form of a candidate and its surroundings: its length, its first separator, and the marks beside it."""
    found = text[start:end]
    separator = next((c for c in found if c in " -.()[]"), "_")
    before, after = text[:start].rstrip(" ")[-1:] if start < 3 else text[start - 3:start].rstrip(" ")[-1:], text[end:end + 1]
    beside = "".join("w" if c.isalnum() else "n" if not c or c.isspace() else c if c in ":=,.(" else "o" for c in (before, after))
    return f"{min(len(found) // 6, 5)}{separator}{beside}"


def candidates_in(text: str | None) -> list[dict]:
    """Base spans and looser candidates beside them, of one text, with their labelers' votes."""
    if not text:
        return []
    spans = [(*span, True) for span in base_spans(text)]
    taken = [(start, end) for _, start, end, _ in spans]
    spans += [(kind, *m.span(), False) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)
              if not any(start < m.end() and m.start() < end for start, end in taken)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": kind, "start": start, "end": end, "base": base, "votes": "".join("-0+"[v + 1] for v in (
        format_vote(kind, text[start:end]), gazetteer_vote(kind, text[start:end]),
        context_vote(text[max(0, start - CONTEXT_CHARS):start]))), "form": form_of(text, start, end)} for kind, start, end, base in spans]


@F.pandas_udf(CANDIDATES)
def _candidates(texts: pd.Series) -> pd.Series:
    return texts.map(candidates_in, na_action=None)


def label_probabilities(votes: np.ndarray, counts: np.ndarray, kinds: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler with -1, 0 or 1; ``counts``
    says how often each pattern occurred, and ``kinds`` has a column per kind.  For each
    kind, every labeler has a reliability, the chance that its vote is right, and personal
    data has a share of the candidates.  Both start from a few imagined cases, so a kind
    with few candidates stays near them.
    """
    weight = kinds * counts[:, None]
    p = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        right = np.where(votes > 0, p[:, None], 1 - p[:, None]) * (votes != 0)
        reliable = (weight.T @ right + 8) / (weight.T @ (votes != 0).astype(float) + 10)
        reliable = np.clip(reliable, MIN_RELIABILITY, MAX_RELIABILITY)
        share = np.clip((weight.T @ p + 2) / (weight.sum(axis=0) + 4), LEAST_SHARE, 1 - LEAST_SHARE)
        log_odds = kinds @ np.log(share / (1 - share)) + (votes * (kinds @ np.log(reliable / (1 - reliable)))).sum(axis=1)
        p = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return p


def train_classifier(features: np.ndarray, targets: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression on soft targets, by gradient descent with a small ridge."""
    weights = np.zeros(features.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-features @ weights))
        weights -= 2.0 * (features.T @ (share * (p - targets)) + 1e-3 * weights)
    return weights


def judge_patterns(patterns: list[tuple[str, str, str, int]]) -> list[float]:
    """The trained classifier's log-odds that each pattern of kind, votes and form is personal data.

    ``patterns`` holds these three and a count.  Forms are few, so the number of patterns
    is bounded however large the corpus is.
    """
    if not patterns:
        return []
    votes = np.array([["-0+".index(v) - 1 for v in votes] for _, votes, _, _ in patterns], dtype=float)
    counts = np.array([n for *_, n in patterns], dtype=float)
    kinds = np.array([[kind == k for k in KINDS] for kind, *_ in patterns], dtype=float)
    marks = sorted({(place, mark) for *_, form, _ in patterns for place, mark in enumerate(form)})
    forms = np.array([[form[place] == mark for place, mark in marks] for *_, form, _ in patterns], dtype=float)
    features = np.hstack([kinds, votes, forms / 2, (kinds[:, :, None] * votes[:, None, :]).reshape(len(votes), -1)])
    # Each kind weighs alike in training, however frequent it is.
    balanced = counts / (kinds @ (kinds.T @ counts))
    weights = train_classifier(features, label_probabilities(votes, counts, kinds), balanced)
    return (features @ weights).tolist()


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace ``text`` by ``spans``, the personal data found in each row's whole text.

    Candidates are found once and written to the shared checkpoint folder, since
    the votes of all rows are counted before any candidate is judged.  A null or
    empty text has no spans.
    """
    found = materialize(docs.withColumn(spans, _candidates(F.col(text))).drop(text))
    counted = sorted(tuple(r) for r in found.select(F.explode(spans).alias("c")).groupBy("c.kind", "c.votes", "c.form").agg(
        F.count(F.lit(1)).alias("n")).collect())
    accepted = [kind + votes + form for (kind, votes, form, _), odds in zip(counted, judge_patterns(counted)) if odds > 0 and kind in LOOSE_KINDS]
    return found.withColumn(spans, F.filter(spans, lambda c: c["base"] | F.concat(c["kind"], c["votes"], c["form"]).isin(accepted)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per fixed pattern, their digest, and all spans."""
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    spans = F.col("spans")
    return find_personal_data(docs).select(
        "doc_id",
        *[count_spans(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        base_digest(spans).alias("base_sha256"),
        span_text(spans).alias("spans"))
