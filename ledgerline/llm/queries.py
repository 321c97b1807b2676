"""The operators over a folder of tables, with the settings used in production.

Each function takes a session and the folder that holds ``documents.parquet`` and
``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .classifier import held_out_scores
from .html_text import page_texts
from .importance import importance_draw
from .licenses import license_matches
from .mixing import mixed_sizes
from .near_duplicates import duplicate_classes
from .packing import packed_pieces
from .quality import quality_verdicts
from .secrets import secret_spans
from .sharding import shard_documents


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(_documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in the documents."""
    return license_matches(_documents(spark, folder))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document for a mix weighted by source."""
    return mixed_sizes(_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_spans(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(_documents(spark, folder))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(_documents(spark, folder))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_pieces(_documents(spark, folder), tokenizer).drop("ids")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their likeness to the texts of ``benchmark.parquet``."""
    return importance_draw(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of ``labels.parquet``."""
    return held_out_scores(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
