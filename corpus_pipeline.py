"""From raw documents to packed training sequences, in four stages.

Each stage takes what the one before kept. Between stages the documents are written as
Parquet, so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import tokenizer_path
from riskloom.llm.near_duplicates import near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import ACCEPT, fit_quality, score_quality
from riskloom.llm.site_lines import drop_boilerplate
from riskloom.session import materialize, table_path

END_ID = 1  # token after each document


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality vote accepts."""
    model = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    rejected = score_quality(docs, model).where(F.col("score") < ACCEPT).select("doc_id")
    return docs.join(materialize(rejected, "quality"), "doc_id", "left_anti").select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    cleaned = drop_boilerplate(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    repeats = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(materialize(repeats, "near_duplicates"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality", accept_quality),
    ("lines", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
