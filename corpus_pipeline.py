"""Clean a text corpus for training, from raw documents to a mix of sources.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's docs. All but the last return the
columns of the documents; the last adds each row's pass and place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.llm import decontamination, mixing, near_dedup, pii, quality_classifier
from graphsync.llm.jobs import with_target_flag
from graphsync.llm.shared import table, written


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that read like those labelled good."""
    ratio = quality_classifier.fit(with_target_flag(spark, docs, folder), F.col("is_target"))
    keyed, cut = quality_classifier.resample(docs, ratio)
    return keyed.where(F.col("key") >= cut).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the documents that hold benchmark items."""
    found = decontamination.find_contamination(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, in brackets."""
    odds = pii.fit(pii.find_spans(docs.select("text")))
    found = pii.classify(pii.find_spans(docs), odds)
    clean = pii.masked("row.text", "spans")
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the training mix: a row for each pass over a document."""
    mixed = mixing.mix_sources(docs)
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_pass", "mix_position")]
    return mixed.select(*own, F.col("pass").alias("mix_pass"), F.col("position").alias("mix_position"))


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
