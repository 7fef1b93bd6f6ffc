"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next one's ``docs``. ``sf_dir`` is the data folder
that holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import decontaminate, ngram_join, quality, sanitize, segmentation
from churnlens.llm.tables import stored, table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules; take boilerplate lines out of the others."""
    return quality.without_rejected(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that reveal it."""
    return sanitize.sanitised(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample segmentations of each text into token ids."""
    model = posixpath.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sampled_segmentations(docs, model)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", remove_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the folder's documents to token ids."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
