"""The operators over the tables of one folder, each with the settings for
production. Every function takes the session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.decontamination import find_benchmark_passages
from campaignlens.llm.filter_audit import audit_filters, few_words, has_signs, repetitive, shouting
from campaignlens.llm.near_duplicates import near_duplicates
from campaignlens.llm.near_vectors import near_duplicate_vectors
from campaignlens.llm.pieces import encode_documents
from campaignlens.llm.secret_scan import PATTERNS, scan_secrets
from campaignlens.llm.token_counts import count_tokens
from campaignlens.llm.toxicity import fit_toxicity, held_out, score_toxicity
from campaignlens.llm.url_filter import Rule, judge_urls
from campaignlens.llm.warc import read_archive, write_archive
from campaignlens.sources.workspace import Scratch

URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked at a similarity of 0.85 on five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL by the listed rules and the vocabulary."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a new WARC archive and read back from it."""
    place = Scratch(spark, "warc").folder
    index = write_archive(_table(spark, folder, "pages"), place)
    return read_archive(index, place, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the decoded text."""
    encoded = encode_documents(_table(spark, folder, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's texts as questions, with the last sentence as the answer."""
    last = r"(?s)^(.*[.?!])\s+(\S.*)$"
    question = F.regexp_extract("text", last, 1)
    return _table(spark, folder, "benchmark").select(
        "item_id", F.when(question != "", question).otherwise(F.col("text")).alias("question"), F.regexp_extract("text", last, 2).alias("answer")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return find_benchmark_passages(_table(spark, folder, "documents"), benchmark_items(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents by a model trained on labels outside the held-out fifth."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity(documents, labels.where(~held_out("doc_id")))
    return score_toxicity(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95, whatever their labels."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.95)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in all documents."""
    found = scan_secrets(_table(spark, folder, "documents"))
    listed = F.filter("spans", lambda s: s.kind.isin([kind for kind, _, _ in PATTERNS]))
    of_kind = lambda kind: F.filter("spans", lambda s: s.kind == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind, _, _ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(listed), 256).alias("base_sha256"), joined("spans").alias("spans"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order: A short texts,
    B repetitive ones, C capitals, D signs of code and markup, E repeated texts."""
    text = F.col("text")
    failures = {"A": few_words(text), "B": repetitive(text), "C": shouting(text), "D": has_signs(text)}
    return audit_filters(_table(spark, folder, "documents"), failures, _table(spark, folder, "labels"), repeats="E")
