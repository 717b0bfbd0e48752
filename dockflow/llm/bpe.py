"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

The encoder finds the longest token at each position with an Aho-Corasick automaton
and keeps a token only if a table of compatible neighbours says that merging could
have produced the pair; otherwise it goes back and tries the next shorter token.
The result is the merges' own result, in time linear in the text.  The decoder
gathers token bytes from one buffer through a table of offsets.
"""

from __future__ import annotations

import json
import os

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.texts import read_text_table

# The vocabulary's split pattern: contractions, words, numbers, symbols, white space.
PIECES = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded pieces, and compared pairs of tokens, that a worker remembers; beyond this many the memory starts anew.
MEMORY_PIECES = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_vocabulary(spec: dict) -> tuple[dict[str, int], dict[str, int], dict[int, int]]:
    """Ids of the tokens, as bytes read as Latin-1, and of the special tokens; the letters' bytes."""
    to_bytes = {ord(letter): byte for byte, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
    return {t.translate(to_bytes): i for t, i in spec["model"]["vocab"].items() if t not in special}, special, to_bytes


class Encoder:
    """Encoder built from the text of a tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.ids, self.special, to_bytes = read_vocabulary(spec)
        merges = [[part.translate(to_bytes) for part in (m.split(" ") if isinstance(m, str) else m)]
                  for m in spec["model"]["merges"]]
        self.merge_rank = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            self.parts.setdefault(self.ids[a + b], (self.ids[a], self.ids[b], rank))
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True)))) if self.special else None
        self._build_automaton()
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.length))]
        self.pair_memory: dict[int, bool] = {}
        self.piece_memory: dict[str, bytes] = {}

    def _build_automaton(self) -> None:
        """Automaton over the tokens that merging can produce, with each one's next shorter prefix token.

        Single bytes stay out of it: they are what remains where no longer token begins.
        """
        made = {t: i for t, i in self.ids.items() if i in self.parts or len(t) == 1}
        self.automaton = ahocorasick.Automaton()
        self.length = [0] * (max(self.ids.values()) + 1)
        self.shorter = [-1] * len(self.length)
        for token, i in made.items():
            if len(token) > 1:
                self.automaton.add_word(token, (len(token) - 1, i))
            self.length[i] = len(token)
            self.shorter[i] = next((made[token[:end]] for end in range(len(token) - 1, 0, -1) if token[:end] in made), -1)
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Their last merges are undone, the later one first.  If a merge across the
        border would have come before the merge just undone, the pair cannot stand.
        """
        a, b, limit, result = left, right, len(self.merge_rank), True
        while result:
            across = self.merge_rank.get((a, b), limit)
            if across < limit:
                result = False
                break
            part_a, part_b = self.parts.get(a), self.parts.get(b)
            rank_a, rank_b = part_a[2] if part_a else -1, part_b[2] if part_b else -1
            if rank_a < 0 and rank_b < 0:
                break
            if rank_a > rank_b:
                # a merge on the left wins ties, so an equal rank across comes too late
                a, limit = part_a[1], rank_a
            else:
                b, limit = part_b[0], rank_b + 1
        if len(self.pair_memory) >= MEMORY_PIECES:
            self.pair_memory.clear()
        self.pair_memory[left << 32 | right] = result
        return result

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as its bytes read as Latin-1."""
        size, length, known = len(piece), self.length, self.pair_memory
        longest = [self.ids[c] for c in piece]
        for end, (before, token) in self.automaton.iter(piece):
            longest[end - before] = token  # matches come by end, so the last one is the longest
        blocked: set[int] = set()
        out: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            end = at + length[token]
            fits = end not in blocked
            if fits and out:
                fits = known.get(out[-1] << 32 | token)
                if fits is None:
                    fits = self.compatible(out[-1], token)
            if fits:
                out.append(token)
                at = end
                if at < size:
                    token = longest[at]
                continue
            token = self.shorter[token]
            if token < 0:  # nothing fits here: go back, where the token before now ends at a blocked place
                blocked.add(at)
                token = out.pop()
                at -= length[token]
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if not self.special_pattern:
            return self._encode_ordinary(text)
        out, done = [], 0
        for m in self.special_pattern.finditer(text):
            out += [self._encode_ordinary(text[done:m.start()]), self.special[m[0]].to_bytes(4, "little")]
            done = m.end()
        return b"".join([*out, self._encode_ordinary(text[done:] if done else text)])

    def _encode_ordinary(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        out = list(map(self.piece_memory.get, pieces))
        if None in out:
            out = [ids if ids is not None else self._encode_new(piece) for piece, ids in zip(pieces, out)]
        return b"".join(out)

    def _encode_new(self, piece: str) -> bytes:
        """Packed ids of a piece, remembered unless it is long."""
        ids = self.piece_memory.get(piece)
        if ids is None:
            as_bytes = piece.encode("utf-8").decode("latin-1")
            ids = b"".join([self.packed[i] for i in self.encode_piece(as_bytes)])
            if len(self.piece_memory) >= MEMORY_PIECES:
                self.piece_memory.clear()
            if len(piece) <= 64:
                self.piece_memory[piece] = ids
        return ids


class Decoder:
    """Decoder built from the text of a tokenizer file."""

    def __init__(self, source: str):
        """One buffer with every token's bytes, and where each token begins in it."""
        ids, special, _ = read_vocabulary(json.loads(source))
        content = {i: t.encode("latin-1") for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        content = [content.get(i, b"") for i in range(max(content) + 1)]
        self.buffer = np.frombuffer(b"".join(content), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(c) for c in content])]).astype(np.int64)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are no valid UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, dtype="<u4")
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ids) or not ends[-1]:
            return ""
        gather = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.buffer[gather].tobytes().decode("utf-8", "replace")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Text of a tokenizer file that the driver or the cluster's storage holds."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()


def built_in_worker(spark: SparkSession, path: str, kind: type):
    """A function for use in tasks that returns an encoder or decoder, built once per Python worker.

    A worker holds a broadcast value for all its tasks, so what is built is kept beside
    the file's text there.
    """
    shared = spark.sparkContext.broadcast({"source": read_tokenizer(spark, path)})

    def codec():
        held = shared.value
        if "codec" not in held:
            held["codec"] = kind(held["source"])
        return held["codec"]

    return codec


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: token ids of the whole text, packed as little-endian unsigned 32-bit integers.

    Special tokens' strings become their own ids.  A null text counts as empty.
    """
    codec = built_in_worker(docs.sparkSession, tokenizer, Encoder)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: codec().encode(t or ""), na_action=None)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_texts(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text of packed token ids, special tokens included; null counts as no ids."""
    codec = built_in_worker(docs.sparkSession, tokenizer, Decoder)

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(lambda p: codec().decode(p or b""), na_action=None)

    return docs.withColumn(text, decode(F.col(ids)))


def token_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: number of tokens, and digests of the ids and of the decoded text.

    ``tokenizer`` defaults to the byte-level vocabulary in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    return decode_texts(encode_texts(docs, tokenizer).drop("text"), tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
