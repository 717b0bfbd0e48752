"""Quality rules: does a document read like trusted text or like the raw corpus?

Every text becomes hashed unigrams and bigrams of its words.  Two multinomials over
the hash buckets, one counted on trusted documents and one on the whole corpus, give
each n-gram a log-likelihood ratio.  The ratio's mean over a document is compared with
a fixed threshold.  Plain rules on length and repetition come first.  Everything runs
as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.texts import read_text_table

BUCKETS = 65_536
# Lowest mean log-likelihood ratio (natural logarithm, per n-gram) of a kept document.
THRESHOLD = -0.15
# Trusted documents that the target multinomial is fitted on: those first by hash.
TRUSTED_DOCUMENTS = 20_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Repetition is looked for in windows of eight words: three times two halves.
DOUBLINGS = 3
# Counts added to the trusted side for each bucket in use, shared out like the raw corpus.
SMOOTHING = 4.0

SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def joined_hashes(hashes: Column, distance: int) -> Column:
    """Hash of each element with the one ``distance`` later; shorter by ``distance``."""
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - distance, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))


def window_hashes(hashes: Column, doublings: int = DOUBLINGS) -> Column:
    """Hashes of all windows of ``2 ** doublings`` words, each joined from two halves."""
    def widen(part: Column, done: int) -> Column:
        return part if done == doublings else let(joined_hashes(part, 2 ** done), lambda h: widen(h, done + 1))
    return widen(hashes, 0)


def repeated_words(hashes: Column, doublings: int = DOUBLINGS) -> Column:
    """Number of words inside windows of ``2 ** doublings`` words that occur at least twice.

    ``hashes`` are the words' 64-bit hashes.  Most texts repeat no window, which the number
    of distinct windows shows; only the others sort their windows to find the repeats.
    """
    width = 2 ** doublings

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(ordered, lambda s: F.filter(s, lambda x, k: (
            (k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        return let(F.array_sort(F.transform(repeats, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - i, F.lit(width)))),
            F.lit(0), lambda total, n: total + n))

    return let(window_hashes(hashes, doublings), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def gram_hashes(words: Column) -> Column:
    """Hashes of a text's words and of its pairs of adjacent words."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(h, joined_hashes(h, 1)))


def bucket_of(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """Log-likelihood ratio of each bucket, trusted documents over all.

    The trusted counts are smoothed towards the raw distribution.  An n-gram that is rare
    in the whole corpus therefore says little, and clean documents pass in small corpora
    too.  Unused buckets have ratio 0.

    ``trusted_ids`` has the ``doc_id`` of a bounded number of documents.  Counts are
    summed in each task before the shuffle, and the result has ``buckets`` entries
    whatever the size of the corpus.
    """
    marked = docs.select("doc_id", text).join(
        F.broadcast(trusted_ids.select("doc_id", F.lit(1).alias("_trusted"))), "doc_id", "left")
    counted = (marked.select(F.explode(gram_hashes(words_of(F.col(text)))).alias("gram"), "_trusted")
               .groupBy(bucket_of(F.col("gram"), buckets).alias("bucket"))
               .agg(F.count("_trusted").alias("trusted"), F.count(F.lit(1)).alias("raw")).collect())
    trusted, raw = (sum(r[k] for r in counted) for k in ("trusted", "raw"))
    added = SMOOTHING * len(counted)
    ratios = [0.0] * buckets
    for r in counted:
        ratios[r["bucket"]] = log((r["trusted"] * raw / r["raw"] + added) / (trusted + added))
    return ratios


def trusted_documents(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic: the first ``most`` by hash of the id."""
    return (labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def measure_quality(docs: DataFrame, ratios: list[float], text: str = "text", quality: str = "quality",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Add ``quality``: counts over the whole text, the mean log-likelihood ratio and the verdict.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in
    repeated windows; ``kept`` is false for those and for a mean ratio under
    ``threshold``.  A null text has no words.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    lines = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def total(grams: Column) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda t, g: t + F.get(table, bucket_of(g, len(ratios))))

    def measures(words: Column) -> Column:
        return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(content) - F.length(F.regexp_replace(content, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(hashes).cast("long").alias("n_repeat_words"),
            (total(hashes) + total(joined_hashes(hashes, 1))).alias("log_ratio")))

    def judged(q: Column) -> Column:
        failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
        return let(q["log_ratio"] / F.greatest(2 * q["n_words"] - 1, F.lit(1)), lambda mean: (
            q.withField("log_ratio", mean).withField("base_failed", failed)
            .withField("kept", ~failed & (mean >= threshold))))

    # One expression, so that a filter on the verdict, which moves into the scan, measures each text once.
    return docs.withColumn(quality, let(let(words_of(F.col(text)), measures), judged))


def keep_good_documents(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    ratios = log_ratios(docs, trusted_documents(labels), text)
    return measure_quality(docs, ratios, text, "_quality").where(F.col("_quality")["kept"]).drop("_quality")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    ratios = log_ratios(docs, trusted_documents(read_text_table(spark, tables_dir, "labels")))
    return measure_quality(docs, ratios).select("doc_id", *[F.col("quality")[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")])
