"""Secret scan: credentials in free text, source code and configuration.

Two finders run over every whole text:

* fixed patterns for assigned passwords and tokens, access key ids and long hex;
* an assignment lexer.  It reads source and configuration syntax into pairs of a
  name and a literal, follows names assigned to other names back to the literal
  they stand for, and scores each literal by how sensitive its target names are
  and how little the literal looks like a word or a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.texts import SPANS, base_digest, count_spans, read_text_table, span_text

KINDS = ["assign", "access", "hex", "literal"]

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

# name = "literal", name: 'literal', name => bare, "name": "literal", name := bare, name: type = "literal"
PAIR = re.compile(r"""(?<![\w.$-])([A-Za-z_][\w.-]*+)["'\]]{0,2}(?:[ \t]*+:[ \t]*+[A-Za-z_][\w.|\[\]]*+(?=[ \t]*+=[^=]))?+"""
                  r"""[ \t]*+(?::=|=>|[:=])[ \t]*+"""
                  r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"'`,;(){}\[\]<>]++))""",
                  re.ASCII)
# A name and its value as two attributes of one element.
ATTRIBUTES = re.compile(r"""\b(?:name|key|id)[ \t]*+=[ \t]*+["']([A-Za-z_][\w.:-]*+)["']\s++value[ \t]*+=[ \t]*+(?:"([^"<>\n]*+)"|'([^'<>\n]*+)')""", re.ASCII)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How strongly each part of a name suggests that its value is a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0,
             "credential": 0.9, "credentials": 0.9, "token": 0.9, "apikey": 1.0, "auth": 0.5,
             "private": 0.5, "access": 0.4, "api": 0.4, "signing": 0.5, "encryption": 0.5, "key": 0.4}
PLACEHOLDERS = {"changeme", "password", "example", "placeholder", "undefined", "required", "optional",
                "disabled", "enabled"}


def name_score(name: str) -> float:
    """Sensitivity of a target name, 0 to 1: its parts' weights add up."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in NAME_PART.findall(name)))


def literal_score(value: str, quoted: bool) -> float:
    """How much a literal looks like a credential, 0 to 1.

    Grows with length, with the entropy of its characters and with the number of
    character classes.  Placeholders, references, bare words and plain sentences score 0.
    """
    if len(value) < 6:
        return 0.0
    if value.lower() in PLACEHOLDERS or value[0] in "<$%{" or len(set(value)) < 4:
        return 0.0
    classes = (any(c.isdigit() for c in value) + any(c.islower() for c in value)
               + any(c.isupper() for c in value) + any(not c.isalnum() and not c.isspace() for c in value))
    if any(c.isspace() for c in value) and (classes < 3 or not quoted):
        return 0.0
    if classes < 2 and not quoted or not quoted and not any(c.isdigit() for c in value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, len(value) / 12) * min(1.0, entropy / 2.5) * min(1.0, 0.5 + 0.25 * classes)


def assigned_literals(text: str) -> list[tuple[str, str, bool, int, int]]:
    """Name-literal pairs: name, value, whether quoted, and the value's span."""
    found = []
    for m in PAIR.finditer(text):
        group = 2 if m[2] is not None else 3 if m[3] is not None else 4
        found.append((m[1], m[group], group != 4, m.start(group), m.end(group)))
    for m in ATTRIBUTES.finditer(text):
        group = 2 if m[2] is not None else 3
        found.append((m[1], m[group], True, m.start(group), m.end(group)))
    return sorted(found, key=lambda pair: pair[3])


def named_secrets(text: str, threshold: float = 0.5) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    A name used as a value stands for the literal it was last assigned before.
    """
    constants: dict[str, tuple[str, bool, int, int]] = {}
    spans = set()
    for name, value, quoted, start, end in assigned_literals(text):
        literal = (value, quoted, start, end)
        if not quoted and value in constants:
            literal = constants[value]
        constants[name] = literal
        if (sensitive := name_score(name)) and sensitive * literal_score(*literal[:2]) >= threshold:
            spans.add(literal[2:])
    return spans


def secrets_in(text: str | None) -> list[dict]:
    """All spans of one text, by start and then by kind."""
    if not text:
        return []
    found = [("assign", *m.span(), True) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), True) for m in ACCESS_ID.finditer(text)]
    found += [("hex", *m.span(), True) for m in LONG_HEX.finditer(text)]
    found += [("literal", *span, False) for span in named_secrets(text)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end", "base"), s)) for s in found]


@F.pandas_udf(SPANS)
def _secrets(texts: pd.Series) -> pd.Series:
    return texts.map(secrets_in, na_action=None)


def find_secrets(text: Column) -> Column:
    """Secret spans of a text column; a null or empty text has none."""
    return _secrets(text)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed pattern, their digest, and all spans.

    One row per document, repeated rows included; a null text counts as empty.
    """
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    spans = F.col("spans")
    return docs.select("doc_id", find_secrets(F.col("text")).alias("spans")).select(
        "doc_id",
        *[count_spans(spans, kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        base_digest(spans).alias("base_sha256"),
        span_text(spans).alias("spans"))
