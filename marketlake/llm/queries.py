"""The operators over the tables of a data folder, with production settings.

Each function takes (spark, data_dir) and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    decontamination,
    exact_neighbours,
    html_text,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    sharding,
    site_lines,
    token_alignment,
    token_files,
    toxicity,
)
from marketlake.llm.storage import saved
from marketlake.session import fresh_dir
from marketlake.sources.tables import read_table

SHARDS = 24


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, and where all of them are."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.col("known_secrets")
    return found.select(
        "doc_id",
        *[secret_scan.count_kind(known, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and how much of it."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    cleaned = site_lines.drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards, and report where each one went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stored = sharding.write_shards(docs, fresh_dir(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        sharding.record_bytes(F.col("text")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    measured = quality.measure_text(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return quality.judge_quality(measured).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    aligned = token_alignment.align_documents(read_table(spark, data_dir, "documents"))
    written = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    described = aligned.withColumn("groups_sha256", written).drop("groups")
    return token_alignment.weigh_links(saved(described, "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("real"))
    finite = F.forall("real", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("real", lambda x: F.floor(64 * x))
    found = exact_neighbours.nearest_by_product(
        vectors.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0
    )
    return found.select("query_id", "rank", "vec_id", "score")
