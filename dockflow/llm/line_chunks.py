"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A text is a sequence of lines, with long lines broken after sentences and clauses.
A hash of the last lines rolls over the hashes of all lines, and where it falls into most of
its residue classes, a chunk ends and the next begins with the same line, so any two
neighbouring lines share a chunk.  Such boundaries depend only on the lines just before
them, so a passage yields the same chunks wherever it stands.  A chunk
of several lines that occurs more than once in the corpus keeps its first occurrence; the
others are removed after their bytes were compared with it.  Everything runs as built-in
Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.quality import let, words_of
from dockflow.llm.texts import read_text_table
from dockflow.session import materialize, run_folder

# A line ends after a line break, or after a mark and the space behind it.
# The first condition only spares most positions the second.  No empty line follows the last separator.
LINE_ENDS = r"(?<=[\n ])(?<=\n|[.!?,;:] )(?!\z)"
MIN_CHARS = 40
# Lines under the rolling hash, and the modulus at which all residues but one make a boundary.
# Few lines and frequent boundaries keep the chunks close to the edges of a shared passage.
ROLLED_LINES = 2
BOUNDARY_MODULUS = 3
# A document is worth keeping if this share of its characters is left, or a run of this many words between cuts.
MIN_LEFT = 0.5
MIN_RUN_WORDS = 50


def lines_of(text: Column) -> Column:
    """Lines with their separators: joined, they are the text again."""
    return F.split(text, LINE_ENDS)


def chunk_text(lines: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(lines, first, size), "")


def rolling_hash(hashes: Column, i: Column) -> Column:
    """Cyclic polynomial hash of the ``ROLLED_LINES`` lines that end at line ``i`` (from 0), from their hashes."""
    rolled = F.get(hashes, i)
    for back in range(1, ROLLED_LINES):
        older = F.get(hashes, i - back)
        rolled = rolled.bitwiseXOR(F.shiftleft(older, back).bitwiseOR(F.shiftrightunsigned(older, 64 - back)))
    return rolled


def chunks_of(text: Column) -> Column:
    """Chunks of several lines: position of the first line, number of lines, 64-bit hash of the lines.

    The last line of a chunk is the first of the next.
    """
    def bounds(hashes: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(hashes)), lambda i: (i == 1) | (i == F.size(hashes)) | (
            rolling_hash(hashes, i - 1) % BOUNDARY_MODULUS != 0))

    def chunks(lines: Column, hashes: Column, found: Column) -> Column:
        def chunk(first: Column, k: Column) -> Column:
            size = F.get(found, k + 1) + 1 - first
            return F.when(F.length(chunk_text(lines, first, size)) >= MIN_CHARS, F.struct(
                first.alias("first"), size.alias("size"), F.xxhash64(F.slice(hashes, first, size)).alias("hash")))
        return F.filter(F.transform(F.slice(found, 1, F.size(found) - 1), chunk), lambda c: c.isNotNull())

    return let(lines_of(text), lambda lines: let(
        F.transform(lines, lambda line: F.xxhash64(F.rtrim(line))), lambda hashes: let(
            bounds(hashes), lambda found: chunks(lines, hashes, found))))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Per document, its chunks that other documents have too: first line, size, hash, and whether to keep it.

    The document with the smallest id keeps a chunk.  Occurrences are reduced in each task
    before the shuffle, so a passage that very many documents share gathers nowhere; the
    join back is one that Spark can split.
    """
    # Written once, as the chunks are read twice and take longer to find than to read.
    path = run_folder(docs.sparkSession, "line-chunks")
    docs.select("_doc", chunks_of(F.col("_text")).alias("_found")).write.parquet(path)
    found = docs.sparkSession.read.parquet(path).select("_doc", F.explode("_found").alias("c")).select("_doc", "c.*")
    owner = F.col("_doc")["id"]
    known = (found.groupBy("hash").agg(F.min(owner).alias("least"), F.max(owner).alias("most"))
             .where("least <> most").select("hash", "least"))
    return (found.join(known, "hash").groupBy("_doc").agg(F.sort_array(F.collect_list(F.struct(
        "first", "size", "hash", (owner == F.col("least")).alias("keep")))).alias("_chunks")))


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                             most_removed: float = 1.0, removed: str = "n_removed") -> DataFrame:
    """Replace ``text`` by what is left without repeated chunks, and add ``removed``, the characters removed.

    A column of that name is replaced.

    A chunk stays in the document with the smallest id.  Null and empty texts, and rows
    without an id, stay as they are.  Documents that lose more than the share
    ``most_removed`` of their characters are left out, unless ``MIN_RUN_WORDS`` words in a
    row remain somewhere.
    """
    rest = [c for c in docs.columns if c not in (text, doc_id, removed)]
    keyed = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("_doc"),
                        F.col(text).alias("_text"), F.struct(*rest, F.lit(0)).alias("_rest"))
    listed = materialize(repeated_chunks(keyed.where(F.col("_doc")["id"].isNotNull())))

    # Compare bytes: a hash that stands for different texts removes nothing.
    texts = keyed.join(listed.hint("shuffle_hash"), "_doc").select(
        let(lines_of(F.col("_text")), lambda lines: F.transform("_chunks", lambda c: F.struct(c["hash"].alias("hash"), F.transform(
            F.slice(lines, c["first"], c["size"]), F.rtrim).alias("lines")))).alias("_found")).select(F.explode("_found").alias("c"))
    unlike = texts.select("c.*").distinct().groupBy("hash").count().where("count > 1").select("hash")
    cuts = (listed.select("_doc", F.explode("_chunks").alias("c")).select("_doc", "c.*").where("not keep")
            .join(unlike, "hash", "left_anti")
            .groupBy("_doc").agg(F.sort_array(F.collect_set(F.struct("first", "size"))).alias("_cuts")))

    def remaining(lines: Column) -> Column:
        bounds = F.concat(F.col("_cuts"), F.array(F.struct((F.size(lines) + 1).alias("first"), F.lit(0).alias("size"))))
        return let(bounds, lambda b: F.transform(b, lambda cut, k: let(
            F.when(k == 0, F.lit(1)).otherwise(F.get(b, k - 1)["first"] + F.get(b, k - 1)["size"]),
            lambda start: chunk_text(lines, start, F.greatest(cut["first"] - start, F.lit(0))))))

    def judged(runs: Column) -> Column:
        def result(t: Column) -> Column:
            lost = size - F.length(t)
            return F.struct(t.alias("text"), lost.alias("removed"), ((lost <= most_removed * size) | F.exists(
                runs, lambda run: F.size(words_of(run)) >= MIN_RUN_WORDS)).alias("kept"))
        return let(F.array_join(runs, ""), result)

    # One expression, so that the filter, which moves below the selection, rebuilds a text once.
    size = F.coalesce(F.length("_text"), F.lit(0))
    left = F.when(F.col("_cuts").isNull(), F.struct(
        F.col("_text").alias("text"), F.lit(0).alias("removed"), F.lit(True).alias("kept"))).otherwise(
        let(let(lines_of(F.col("_text")), remaining), judged))
    return (keyed.join(cuts.hint("shuffle_hash"), "_doc", "left").withColumn("_left", left)
            .where(F.col("_left")["kept"])
            .select(F.col("_doc")["id"].alias(doc_id), F.col("_left")["text"].alias(text),
                    *[F.col("_rest")[c].alias(c) for c in rest],
                    F.col("_left")["removed"].cast("long").alias(removed)))


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Documents without repeated passages; those of which only scraps are left go.

    A copy of an earlier document is left with scraps between its chunks, which are of no use.
    A document that quotes much but has a passage of its own keeps all that is left.
    """
    return remove_repeated_passages(docs, text, doc_id, most_removed=1 - MIN_LEFT, removed="_removed").select(*docs.columns)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many characters were removed."""
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    return remove_repeated_passages(docs)
