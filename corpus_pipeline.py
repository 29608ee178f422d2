"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps; its
result is written as Parquet and read again, so a lost executor or a stopped run costs one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclima.llm import bpe, mixing, near_duplicates, quality_classifier, quality_rules
from agroclima.llm.scratch import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; remove common lines from the others."""
    judged = quality_rules.quality_rules(docs).where("kept")
    return judged.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(*COLUMNS)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, scores as poor."""
    model = quality_classifier.learn_quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    scored = quality_classifier.score_quality(docs.select(*COLUMNS), model)
    return scored.where(F.col("score") >= quality_classifier.GOOD).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (80 % of five-word runs).

    Different texts under one doc_id are documents of their own; of equal rows one stays.
    """
    keyed = docs.select(*COLUMNS).withColumn("_key", F.xxhash64("doc_id", F.lit(0), "text"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = (
        groups.select(F.col("doc_id").alias("_key"), "component_id")
        .distinct()
        .join(keyed.select("_key", "doc_id").distinct(), "_key")
        .groupBy("component_id")
        .agg(F.min(F.struct("doc_id", "_key")).alias("first"))
        .select("first._key")
        # As many rows as documents stay: no broadcast.
        .hint("merge")
    )
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to reach each source's weight, in training order."""
    return mixing.in_training_order(mixing.mix_sources(docs)).select(*COLUMNS)


def with_place(docs: DataFrame) -> DataFrame:
    """Add ``place``, which grows along the rows of a table as they were written.

    Spark reads a table's files in any order, but each row knows its file's number and where
    it stands in it. Rows that come from no files keep the order they have.
    """
    try:
        stored = docs.withColumns({"_file": F.col("_metadata.file_name"), "_at": F.col("_metadata.row_index")})
    except AnalysisException:
        return docs.withColumn("place", F.monotonically_increasing_id())
    # Spark names files part-<task>-<id>-c<file of the task>: at most 2**20 tasks of 2**10 files.
    task, file = (F.coalesce(F.regexp_extract("_file", p, 1).try_cast("long"), F.lit(0)) for p in (r"part-(\d+)", r"-c(\d+)[.]"))
    return stored.withColumn("place", (task * 2**10 + file) * 2**33 + F.col("_at")).drop("_file", "_at")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as packed token ids; ``place`` keeps the training order."""
    return bpe.encode_documents(with_place(docs).select(*COLUMNS, "place")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; returns the encoded training documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
