"""Queries that run the operators on the standard tables, replacing large outputs with hashes."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.corpus import DOCUMENTS, LABELS
from streamtally.llm.exact_dedup import find_exact_duplicates
from streamtally.llm.near_dedup import find_near_duplicates
from streamtally.llm.packing import pack_documents
from streamtally.llm.sentence_pieces import encode_pieces
from streamtally.llm.similarity import Similarity
from streamtally.llm.substring_dedup import remove_duplicate_substrings
from streamtally.llm.token_files import read_token_files, write_token_files
from streamtally.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from streamtally.llm.toxicity_model import ToxicityModel
from streamtally.llm.words import WORD_PATTERN
from streamtally.workspace import new_folder


def is_held_out() -> Column:
    """Return whether a row is in the 20% of ids held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    train_labels = LABELS.read(spark, data_dir).where(~is_held_out())
    return train_toxicity(DOCUMENTS.read(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the start of its most toxic passage."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return score_toxicity(docs, standard_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "worst_word",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    duplicates = find_exact_duplicates(DOCUMENTS.read(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity of word bigrams."""
    components = find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), Similarity(shingle_words=2)
    )
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 35+ words, and hash the remaining words."""
    deduplicated_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    return remove_duplicate_substrings(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(deduplicated_text, F.lit("")), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    return pack_documents(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "start", "length", ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(DOCUMENTS.read(spark, data_dir), verify=True)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(DOCUMENTS.read(spark, data_dir), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32()
    )


def ids_crc32() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")


def equivalent_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL that tests compare the named query against."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text("utf-8")
