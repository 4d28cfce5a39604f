"""Entry points of the text operators: each takes (spark, data_dir) and reads the tables in ``data_dir``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import line_dedup, mixing, near_duplicates, packing, personal_data, quality_rules, search, sharding, site_quality, token_counts
from retailflow.llm.text import word_count
from retailflow.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def tokenizer_file(name: str, folder: str | None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before and lines dropped because ten documents or more have them, and a digest of the rest."""
    kept = line_dedup.drop_common_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mix(docs, F.col("words"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards"
    )


def ruled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text counts, and whether it passes the base rules and the rules with tested cutoffs."""
    return quality_rules.apply_rules(documents(spark, data_dir), labels(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near-duplicates it belongs to and whether it stands for the group."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its bytes and tokens, and whether it is longer than a context of 4096 tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of well-formed personal data, a digest of those spans, and all spans found."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    counts = [
        F.size(F.filter("base", _is(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    every = F.concat("base", F.array_sort("more"))
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"), personal_data.written(every).alias("spans")
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a document: its place in the training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is of low quality or toxic, by its text and its site, and whether it is kept."""
    return site_quality.judge(documents(spark, data_dir), labels(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark item: the ten documents whose words match it best, to see where benchmark texts may have leaked in."""
    return search.search(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shard of eight and its place there; shards have equal counts and equal texts stay together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).cast("long").alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return sharding.assign(docs, F.array("digest")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
