"""The corpus pipeline: from raw documents to token ids, one written table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm import bpe, decontaminate, line_chunks, quality, simhash
from dockflow.llm.texts import read_text_table
from dockflow.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents."""
    return quality.keep_good_documents(docs, read_text_table(spark, tables_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; drop documents that were mostly such passages."""
    return line_chunks.drop_repeated_passages(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_text_table(spark, tables_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids; the text is what they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode_texts(bpe.encode_texts(docs, tokenizer).drop("text"), tokenizer, text="text")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_text_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
