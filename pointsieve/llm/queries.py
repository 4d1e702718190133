"""The corpus operators applied to the tables of an input folder.

Each function takes the session and the folder and returns one row per
document or piece, with digests instead of texts and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.llm import (
    byte_pairs,
    chat,
    exact_duplicates,
    fingerprints,
    packing,
    periodic_runs,
    prefix_coding,
    private_data,
    repeated_passages,
    similar_documents,
    token_alignment,
    token_files,
    toxicity,
)
from pointsieve.sources.tables import table_path


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary (default: byte-level BPE) in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def private_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in each document."""
    found = private_data.find_private_data(read(spark, base, "documents").select("doc_id", "text"))
    certain = F.col("certain")
    counts = [F.size(private_data.of_kind(certain, k)).cast("long").alias(f"n_{k}") for k in private_data.KINDS]
    digest = F.sha2(private_data.span_text(certain), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, private_data.span_text(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    vocabulary = vocabulary_file()
    rows = byte_pairs.encode_texts(read(spark, base, "documents").select("doc_id", "text"), vocabulary)
    rows = byte_pairs.decode_ids(rows, vocabulary)
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of each document and its likeness to an edited text and to
    the next document."""
    rows = fingerprints.compare_with_edited(read(spark, base, "documents"))
    own, changed, following = F.col("own"), F.col("changed"), F.col("next_own")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(own).alias("fingerprint"),
        fingerprints.fingerprint_text(changed).alias("edited_fingerprint"),
        fingerprints.likeness(own, changed).alias("near_edited"),
        fingerprints.likeness(own, following).alias("near_next"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of documents and their places in training sequences."""
    pieces = packing.pack_documents(read(spark, base, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents as read back from the token files written from them."""
    path = token_files.write_token_files(read(spark, base, "documents"), vocabulary_file())
    rows = token_files.read_token_files(spark.read.parquet(path))
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """For each document the one that stands for its group of equal texts."""
    rows = exact_duplicates.find_exact_duplicates(read(spark, base, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document, and those left without repeated passages."""
    rows = repeated_passages.remove_repeated_passages(read(spark, base, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Component of near-duplicates that each document belongs to."""
    rows = similar_documents.group_similar_documents(read(spark, base, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = read(spark, base, "documents").select("doc_id", "text")
    rows = toxicity.score_toxicity(documents, read(spark, base, "labels").select("doc_id", "toxic"))
    return rows.select(
        "doc_id",
        (~toxicity.may_learn(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def conversation_perspectives(spark: SparkSession, base: str) -> DataFrame:
    """Each conversation as a training text for each of its speakers."""
    return chat.render_perspectives(read(spark, base, "conversations"))


def prefix_encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of each document by its prefixes, and the bytes they decode to."""
    ranks = vocabulary_file(name="byte_bpe_50k.tiktoken")
    rows = prefix_coding.encode_by_prefixes(read(spark, base, "documents").select("doc_id", "text"), ranks)
    rows = prefix_coding.decode_by_prefixes(rows, ranks)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual its
    matches are in the corpus."""
    links = token_alignment.link_tokens(
        read(spark, base, "documents").select("doc_id", "text"),
        vocabulary_file(name="byte_bpe_50k.tiktoken"),
        vocabulary_file(name="piece_bpe_32k.model"),
    )
    scores = token_alignment.score_links(links, token_alignment.count_pairs(links))
    groups = token_alignment.token_groups(links)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    groups = groups.select("__row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
    sums = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n_best", "count_sum")]
    return groups.join(scores, "__row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of ``doc_id`` and ``text``: their number, the one that repeats its
    period most often and digests of all runs and of the text without repeats."""
    rows = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    runs = F.col("runs")
    # Exact ratios, compared crosswise; the first of equal ones stays.
    most = F.aggregate(
        runs,
        F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
        lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best),
    )
    listed = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = rows.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        most.alias("most"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("(1000 * most.length) div most.period")
    return rows.select("doc_id", "n_runs", "most.*", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
