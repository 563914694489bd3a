"""From raw documents to training tokens, in stages that each read the last one's files.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with all their columns; the last returns token ids. ``docs`` has the columns
``doc_id, text, lang, source, n_chars``; others are passed on. Documents without an
id can't be named by a decision and stay until the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.llm.copies import exact_copies
from supportlens.llm.quality import quality_scores
from supportlens.llm.similar import similar_groups
from supportlens.llm.templates import find_leaks
from supportlens.llm.tokens import encode_texts
from supportlens.session import fresh_work_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti")


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely poor than good."""
    scores = quality_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scores.where("score < 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text up to white space."""
    copies = exact_copies(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    left = _without(docs, copies.where("not kept"))
    # A row that repeats id and text too can only be told apart by its number.
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    numbered = left.withColumn("_repeat", F.row_number().over(same))
    return numbered.where("_repeat = 1 or doc_id is null").drop("_repeat")


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word sequences."""
    return _without(docs, similar_groups(docs).where("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions, also with other parameters."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, packed ``ids`` and ``n_tokens``."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("reject poor documents", reject_poor),
    ("drop exact copies", drop_copies),
    ("drop near duplicates", drop_similar),
    ("drop benchmark leaks", drop_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a table in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
