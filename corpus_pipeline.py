"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes all documents that the stage before kept and returns a table
of the same columns; the last returns where each piece of text stands in the
training sequences. Stages hand over Parquet, so a lost executor costs a
re-read and a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import jobs, line_dedup, mixing, near_duplicates, packing, site_quality
from retailflow.llm.text import word_count
from retailflow.sources.staging import stage


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier takes for low quality or toxic."""
    rejected = site_quality.judge(docs, jobs.labels(spark, sf_dir)).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out lines that ten documents or more share; the documents stay."""
    kept = line_dedup.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, in random order; a document taken twice is two rows."""
    return mixing.draw(mixing.mix(docs, word_count(F.col("text"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json", None))


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is staged under the shared checkpoint folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, step in STAGES:
        docs, _ = stage(step(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
