"""Queries that run each corpus operator on a full table, each taking `(spark, data_dir)`.

The input tables are `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from flatmart.llm import defaults
from flatmart.llm.decontamination import find_contamination
from flatmart.llm.embedding_duplicates import cluster_embeddings
from flatmart.llm.near_duplicates import find_duplicate_clusters
from flatmart.llm.packing import pack_sequences, write_sequences
from flatmart.llm.pseudonyms import pseudonymize
from flatmart.llm.quality_rules import score_quality
from flatmart.llm.repeats import remove_repeats
from flatmart.llm.sentence_pieces import encode_and_verify
from flatmart.llm.token_counts import count_tokens
from flatmart.runtime.scratch import scratch_path
from flatmart.sources.tables import load_table

TOKEN_LIMIT = 512


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return find_duplicate_clusters(_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and containment scores."""
    docs = _documents(spark, data_dir)
    matches_by_doc = (
        find_contamination(docs, load_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("item_id", "containment"))).alias("matches")
        )
    )
    matches = coalesce("matches", array())
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            (size(matches) > 0).alias("contaminated"),
            size(matches).alias("n_matches"),
            matches.alias("matches"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.9), connected component and keep flag."""
    return cluster_embeddings(load_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using rules trained with a third of the labels held out."""
    scored = score_quality(
        _documents(spark, data_dir), defaults.fit_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        defaults.held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write them to Parquet and read them back."""
    sequences = pack_sequences(_documents(spark, data_dir), defaults.load_byte_bpe())
    return write_sequences(sequences, scratch_path(spark, "sequences"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replaced values."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, defaults.get_pseudonym_key(spark), count_col="n_replaced")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, their count, and whether the text round-trips."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return encode_and_verify(docs, defaults.load_unigram_model()).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure passages of 50+ bytes repeated from earlier documents and hash the remaining text."""
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over `TOKEN_LIMIT` tokens."""
    counts = count_tokens(_documents(spark, data_dir), defaults.load_byte_bpe())
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")
