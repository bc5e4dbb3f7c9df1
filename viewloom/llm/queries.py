"""Predefined corpus queries, each taking a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from viewloom.llm import (
    line_rules,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
    warc,
)
from viewloom.llm.frames import to_utf8_bytes
from viewloom.llm.labelled import in_fold
from viewloom.session import create_scratch_folder, apply_runtime_settings

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
SCORE_THRESHOLD = 0.7
# (number of folds, index of the fold excluded from training)
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return apply_runtime_settings(spark).read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return toxicity.train_toxicity(
        docs, train_labels.selectExpr("doc_id", "toxic AS label")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, read them back via the index, and return payload sizes and digests."""
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark).uri
    )
    return warc.read_pages(index).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into training sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, SEQUENCE_TOKENS, keep_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on the high-quality documents outside the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_HOLDOUT)
    positives = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & (col("quality") == 1)
    )
    return _predictions(
        quality.score_quality(docs, quality.train_quality(docs, positives)), is_held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels outside the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return _predictions(scored, in_fold(*TOXICITY_HOLDOUT))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is kept after per-source boilerplate removal."""
    results = line_rules.evaluate_line_rules(read_table(spark, data_dir, "documents"))
    results = results.withColumn("n_removed_lines", size("removed_lines").cast("long"))
    return results.drop("text_hash", "host_hash", "removed_lines")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards, balanced by row count and clustered by metadata."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        docs, NUM_SHARDS, balance="rows", carry=["doc_id"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and return per-document statistics."""
    text_bytes = length(to_utf8_bytes("text")).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        text_bytes.alias("n_bytes"),
        (text_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


READY_MADE = (
    simhash_groups,
    warc_round_trip,
    packed_pieces,
    quality_scores,
    toxicity_scores,
    source_mix,
    line_rule_verdicts,
    nearest_embeddings,
    hilbert_shards,
    repeat_removal,
)


def _predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
