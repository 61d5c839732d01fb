"""Queries that apply the text operators to full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2

from claimforge.llm import (
    bpe,
    language,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    token_lengths,
)
from claimforge.llm.language_model import fit_language_model
from claimforge.llm.tables import read_text_table


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return quality.quality_report(read_text_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines and report each document's remaining text."""
    return line_dedup.line_dedup_report(read_text_table(spark, data_dir, "documents"))


def fused_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document, with a model fitted on the documents.

    Each row has either a page_id or a doc_id. Documents have no declared language, and their
    source is used as the host.
    """
    documents = read_text_table(spark, data_dir, "documents")
    signals = language.extract_page_signals(
        read_text_table(spark, data_dir, "pages")
    ).unionByName(
        documents.select("doc_id", "text", col("source").alias("host")),
        allowMissingColumns=True,
    )
    return language.identify_languages(
        signals, fit_language_model(documents), ["doc_id", "page_id"]
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 five-word shingle similarity, marking each lowest id as kept."""
    documents = read_text_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        documents, near_dedup.SimilarityConfig(threshold=0.85)
    )


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on a corpus-sized mix with source weights 1, 2 and 3 assigned round-robin."""
    sizes = mixing.document_sizes(read_text_table(spark, data_dir, "documents"))
    return mixing.mix_report(
        sizes, mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and retention at each limit."""
    documents = read_text_table(spark, data_dir, "documents")
    return token_lengths.length_histogram(documents, bpe.WordBpe())


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    round_tripped = bpe.encode_and_decode(
        read_text_table(spark, data_dir, "documents"), bpe.WordBpe()
    )
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
