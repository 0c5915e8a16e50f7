"""Corpus jobs over a folder of stored tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.llm import (
    cross_entropy,
    decontamination,
    language_id,
    mixing,
    near_dedup,
    packing,
    phrases,
    pii,
    quality_classifier,
    quality_rules,
    token_counts,
    url_filter,
)
from graphsync.llm.shared import labelled_ids, table, written

TOKEN_LIMIT = 1024
#: Token that closes each text in a packed sequence.
END_TOKEN = 1
#: Labelled documents that the quality classifier's target learns from, at most.
MOST_LABELLED = 50_000
GOOD = "quality = 1 and toxic = 0"


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = url_filter.compile_rules(spark, (*url_filter.SITE_RULES, *url_filter.TERM_RULES))
    return url_filter.judge_urls(table(spark, folder, "pages"), rules, keep=("page_id",))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    counts = quality_rules.apply_rules(table(spark, folder, "documents"), keep=("doc_id",))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return counts.select(*first, *(c for c in counts.columns if c not in first))


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document; the vocabulary lies in $TOKENIZER_DIR."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), _vocabulary(), keep=("doc_id",))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of those labelled."""
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = language_id.fit(documents.where(~F.coalesce("held_out", F.lit(False))))
    return language_id.predict(documents, model, keep=("doc_id", "held_out"))


def with_target_flag(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Each document as doc_id, text, and whether it is one of the good labelled ones."""
    good = labelled_ids(table(spark, folder, "labels"), GOOD, MOST_LABELLED).withColumn("is_target", F.lit(True))
    return documents.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Log weight of every document against the good labelled ones, and whether the sample keeps it."""
    documents = table(spark, folder, "documents")
    ratio = quality_classifier.fit(with_target_flag(spark, documents, folder), F.col("is_target"))
    keyed, cut = quality_classifier.resample(documents.select("doc_id", "text"), ratio)
    return keyed.select("row.doc_id", "log_weight", "key", (F.col("key") >= cut).alias("kept"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, linked by two-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def score_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Loss per token of every document under models of good labelled text and of all text."""
    documents = table(spark, folder, "documents")
    good = table(spark, folder, "labels").where(GOOD).select("doc_id").distinct().withColumn("is_target", F.lit(True))
    models = cross_entropy.fit(documents.select("doc_id", "text").join(good, "doc_id", "left"), F.col("is_target"))
    return cross_entropy.score(documents, models, keep=("doc_id",))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers and names."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix with flatter source weights, as large as the corpus."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "row.source", "n_tokens", "weight", "pass", "position")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = written(pii.find_spans(table(spark, folder, "documents").select("doc_id", "text"))
                    .select(F.struct("row.doc_id").alias("row"), "sure", "proposed"), "spans")
    counts = [F.expr(f"size(filter(sure, x -> x.kind = '{p.kind}'))").cast("long").alias(f"n_{p.kind}") for p in pii.SURE]
    return pii.classify(found, pii.fit(found)).select(
        "row.doc_id", *counts, F.sha2(pii.described("sure"), 256).alias("base_sha256"),
        pii.described("spans").alias("spans"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The word sequences of each language that stick together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into training sequences; the vocabulary lies in $TOKENIZER_DIR."""
    return packing.pack_texts(table(spark, folder, "documents"), _vocabulary(), END_TOKEN, keep=("doc_id",))
