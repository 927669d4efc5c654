"""Prepares a folder's documents for training, stage by stage.

Every stage takes the session, the documents that the stage before kept, and
the folder with the other tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.decontamination import find_benchmark_passages
from campaignlens.llm.near_duplicates import near_duplicates
from campaignlens.llm.pieces import encode_documents
from campaignlens.llm.queries import benchmark_items, piece_model
from campaignlens.llm.secret_scan import redact, scan_secrets
from campaignlens.llm.toxicity import fit_toxicity, toxicity
from campaignlens.sources.workspace import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones finds harmless.
    NULL and empty texts are, and so is everything if no label is toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(model, "text") < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and all others. Documents
    without words, NULL texts among them, are no duplicates; rows that repeat a
    kept doc_id stay."""
    repeated = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; all of them if it is empty."""
    leaked = find_benchmark_passages(docs, benchmark_items(spark, sf_dir)).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret. NULL texts stay NULL,
    and n_chars, if there is such a column, follows the text."""
    cleaned = redact(docs, scan_secrets(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's ids for training, with the text they decode to; NULL and
    empty texts have no ids."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the last one wrote."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return docs
