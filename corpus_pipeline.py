"""Prepare a training corpus: from raw documents to token ids, one stored stage after another.

Every stage is a function of (spark, documents, folder of tables). Its result is written as
Parquet and read again as the next stage's documents, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.context import run_dir
from ledgerloom.llm import benchmark_leaks, bpe, line_quality, line_spread, similar_texts
from ledgerloom.sources.tables import read_table, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Clean texts line by line and drop the documents that fail."""
    return line_quality.clean_documents(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that many sites repeat."""
    return line_spread.dedupe_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similar_texts.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the remaining texts, and the text that they decode to."""
    return bpe.encode_documents(docs, bpe.default_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), folder, f"stage-{k}")
    return docs
