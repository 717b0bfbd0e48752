"""Phrases whose words belong together, mined from phrase counts kept as sorted streams.

Every frequent word gets a number, in the order of its language and spelling.  Every
position of the corpus then gives one window: the next four words, as numbers.  The
windows are sorted across all tasks.  In this prefix order all occurrences of a phrase lie
side by side, so one pass over the stream counts the phrases of every length; a phrase that
reaches over the end of a part leaves a partial count, and these are added up.

The counts of a phrase's first and last words, and of the phrases that extend it by a word,
come from merge joins of the count stream in prefix order and in suffix order.

A phrase is at most as frequent as any word in it, so words that are too rare end a window.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.texts import read_text_table
from dockflow.operators.joins import broadcast_if_small
from dockflow.operators.relational import global_row_number
from dockflow.session import materialize, run_folder

MIN_COUNT = 30
TOP = 2_000
# A phrase is dropped if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 80
# Words that a task numbers at once.
CHUNK_WORDS = 2_000_000
NO_LANG = "und"
# A-Z to lower case; everything that ends a piece of text to a full stop.
PIECE_BYTES = bytes(c + 32 if 65 <= c <= 90 else 46 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


def number_words(docs: DataFrame, chunk_words: int) -> DataFrame:
    """The corpus in chunks of one language: distinct words, their counts, and the text as their positions.

    Position 0 stands for the end of a piece.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, part = 0, TaskContext.get().partitionId()
        texts: dict[str, tuple[defaultdict, array]] = {}

        def chunk(lang: str) -> pd.DataFrame:
            nonlocal made
            made += 1
            numbers, codes = texts.pop(lang)
            codes = np.array(codes, dtype=np.int32)
            return pd.DataFrame({"chunk": [part << 32 | made], "lang": [lang], "words": [[w.decode("utf-8", "replace") for w in numbers]],
                                 "uses": [np.bincount(codes, minlength=len(numbers))], "codes": [codes.tobytes()]})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in texts:
                    numbers = defaultdict()
                    numbers.default_factory = numbers.__len__
                    numbers[b"."] = 0
                    texts[lang] = numbers, array("i")
                numbers, codes = texts[lang]
                words = text.encode("utf-8", "replace").translate(PIECE_BYTES).replace(b".", b" . ").split()
                codes.extend(map(numbers.__getitem__, words))
                codes.append(0)
                if len(codes) >= chunk_words:
                    yield chunk(lang)
        for lang in list(texts):
            yield chunk(lang)

    return docs.mapInPandas(encode, "chunk long, lang string, words array<string>, uses array<long>, codes binary")


def windows_of(codes: np.ndarray, numbers: np.ndarray) -> pd.DataFrame:
    """Distinct windows of two to four frequent words, sorted, with their counts.

    ``numbers`` gives each code's word number, 0 for rare words and ends.  ``head`` holds a
    window's first two numbers, ``tail`` the next two, or 0 where the text ends earlier.
    """
    words = np.concatenate([numbers[codes], np.zeros(3, dtype=np.int64)])
    first, second, third, fourth = words[:-3], words[1:-2], words[2:-1], words[3:]
    starts = np.flatnonzero((first > 0) & (second > 0))
    head, tail = first[starts] << 32 | second[starts], third[starts] << 32 | np.where(third[starts] > 0, fourth[starts], 0)
    order = np.lexsort((tail, head))
    head, tail = head[order], tail[order]
    new = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])])[:len(head)])
    return pd.DataFrame({"head": head[new], "tail": tail[new], "uses": np.diff(np.append(new, len(head)))})


def count_windows(chunks: DataFrame, numbered: DataFrame) -> DataFrame:
    """The windows of every chunk; ``numbered`` has ``lang``, ``word`` and ``number``."""
    places = chunks.select("chunk", "lang", F.posexplode("words").alias("code", "word")).join(
        numbered.select("lang", "word", "number"), ["lang", "word"]).select(F.col("chunk").alias("of_chunk"), "code", "number")

    def windows(chunk: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        if not len(places):
            return pd.DataFrame({"head": [], "tail": [], "uses": []}, dtype=np.int64)
        codes = np.frombuffer(chunk["codes"].iloc[0], dtype=np.int32)
        numbers = np.zeros(codes.max() + 1, dtype=np.int64)
        numbers[places["code"]] = places["number"]
        return windows_of(codes, numbers)

    return chunks.select("chunk", "codes").groupBy("chunk").cogroup(places.groupBy("of_chunk")).applyInPandas(
        windows, "head long, tail long, uses long")


def count_phrases(windows: DataFrame, min_count: int) -> DataFrame:
    """Frequent phrases of two to four words, as ``words`` (their numbers) and ``uses``."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            head, tail, uses = (batch[c].to_numpy() for c in ("head", "tail", "uses"))
            for keep, given in ((0, None), (-1 << 32, tail >> 32), (-1, tail & 0xFFFFFFFF)):
                rest = tail & keep
                starts = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (rest[1:] != rest[:-1])]))
                counts = np.add.reduceat(uses, starts)
                chosen = counts >= min_count
                chosen[[0, -1]] = True  # these may go on in another part
                if given is not None:
                    chosen &= given[starts] > 0
                yield pd.DataFrame({"head": head[starts][chosen], "tail": rest[starts][chosen], "uses": counts[chosen]})

    stream = windows.repartitionByRange("head", "tail").sortWithinPartitions("head", "tail")
    low = F.lit(0xFFFFFFFF).cast("long")
    words = F.array(F.shiftright("head", 32), F.col("head").bitwiseAND(low), F.shiftright("tail", 32), F.col("tail").bitwiseAND(low))
    return (stream.mapInPandas(scan, "head long, tail long, uses long").groupBy("head", "tail").agg(F.sum("uses").alias("uses"))
            .where(F.col("uses") >= min_count).select(F.filter(words, lambda w: w > 0).alias("words"), "uses"))


def score_phrases(phrases: DataFrame, word_counts: DataFrame) -> DataFrame:
    """The phrases that no longer one covers, with ``l``, ``r`` and ``score`` of their weakest cut.

    Both inputs have ``words`` and ``uses``.  An occurrence of a phrase two words longer is
    one of a phrase a word longer too, so covering phrases of one more word are enough.
    """
    size, cut = F.size("words"), F.col("cut")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "words", "uses", "cut", F.slice("words", F.lit(1), cut).alias("left"), F.slice("words", cut + 1, size - cut).alias("right"))
    counts = phrases.unionByName(word_counts)
    prefixes = counts.select(F.col("words").alias("left"), F.col("uses").alias("l")).hint("merge")
    suffixes = counts.select(F.col("words").alias("right"), F.col("uses").alias("r")).hint("merge")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cuts.join(prefixes, "left").join(suffixes, "right")
              .withColumn("score", F.expr("cast(uses as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)"))
              .groupBy("words").agg(F.first("uses").alias("uses"), F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    longer = cuts.where("size(words) > 2")
    covers = (longer.where("size(right) = 1").select(F.col("left").alias("words"), F.col("uses").alias("longer"))
              .union(longer.where("cut = 1").select("right", "uses")).groupBy("words").agg(F.max("longer").alias("longer")))
    covered = F.coalesce(exact("longer") * 100 >= exact("uses") * COVERED_PERCENT, F.lit(False))
    return scored.join(covers.hint("merge"), "words", "left").where(~covered).select("words", "uses", "best.l", "best.r", "best.score")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP,
                 chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Each language's ``top`` phrases of two to four words, from the most to the least bound.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the
    two parts at its weakest cut, the language's number of words ``n``, and ``score``, which
    is ``2,000,000 * a / (l + r)`` rounded down.  Phrases lie within pieces of text between
    punctuation marks or line ends.  Only A-Z is lower-cased.  Null texts have no words; rows
    without a language count as ``und``.  Equal scores are ordered by count, then by phrase.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    texts = docs.select(F.coalesce(lang, F.lit(NO_LANG)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    number_words(texts, chunk_words).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    counted = materialize(chunks.select("lang", F.explode(F.arrays_zip("words", "uses")).alias("w")).where("w.words <> '.'")
                          .groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.uses").alias("uses")))
    numbered = materialize(global_row_number(counted.where(F.col("uses") >= min_count), [F.col("lang"), F.col("word")], "number"))
    phrases = materialize(count_phrases(count_windows(chunks, numbered), min_count))
    scored = score_phrases(phrases, numbered.select(F.array(F.col("number").cast("long")).alias("words"), "uses"))
    spelled = (scored.select("*", F.posexplode("words").alias("at", "number"))
               .join(numbered.select("number", "lang", "word"), "number")
               .groupBy("words").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"),
                                     *[F.first(c).alias(c) for c in ("uses", "l", "r", "score")])
               .withColumn("phrase", F.array_join("spelled.word", " ")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("uses"), "phrase"))
    totals = broadcast_if_small(materialize(counted.groupBy("lang").agg(F.sum("uses").alias("n"))))
    return spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", F.col("uses").alias("a"), "l", "r", "n", "score")


def phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most bound phrases of each language in ``documents``."""
    return mine_phrases(read_text_table(spark, tables_dir, "documents", "lang", "text"))
