"""From raw documents to packed training sequences, one written stage at a time.

Each stage takes the documents that the one before it left, as a table, and
returns those it lets pass; the last returns packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.llm import exact_duplicates, packing, private_data, similar_documents, toxicity
from pointsieve.llm.queries import read, vocabulary_file
from pointsieve.llm.storage import written


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    scored = toxicity.score_toxicity(docs, read(spark, sf_dir, "labels").select("doc_id", "toxic"))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_duplicates.find_exact_duplicates(docs).where("kept").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return similar_documents.group_similar_documents(docs).where("kept").select(*docs.columns)


def with_private_data_redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    found = private_data.find_private_data(docs)
    found = found.withColumn("text", private_data.redacted(F.col("text"), F.col("spans")))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, placed in sequences for training."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", with_private_data_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
