"""Preprocess raw documents into packed training sequences.

The stages are toxicity filtering, exact, near and substring deduplication, and sequence
packing. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the standard tables,
and all but the last preserve the input columns. See each stage's operator for how it handles
null or empty text, missing or duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.corpus import DOCUMENTS
from streamtally.llm.exact_dedup import drop_exact_duplicates
from streamtally.llm.near_dedup import drop_near_duplicates
from streamtally.llm.packing import pack_documents
from streamtally.llm.queries import ids_crc32, standard_toxicity_model
from streamtally.llm.shuffles import materialize_and_clean_shuffles
from streamtally.llm.substring_dedup import remove_duplicate_substrings
from streamtally.llm.toxicity import drop_toxic
from streamtally.session import build_session
from streamtally.storage import TempLocation, Location
from streamtally.workspace import new_folder, working_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, standard_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 35 words or more, and drop fully duplicated documents.

    ``n_chars`` is recomputed for modified text. Documents without duplicates are unchanged.
    """
    # Nest the input columns in a struct so the operator's output columns cannot overwrite them.
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(docs.select("doc_id", "text", passthrough))
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning segments with token ids and a CRC32."""
    return pack_documents(docs).select("*", ids_crc32())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor only
    reruns that executor's tasks. An intermediate table is deleted once the next one is written.
    """
    staging_dir = Location(spark, new_folder(spark, "corpus"))
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        stage_table = TempLocation(staging_dir, name)
        docs = materialize_and_clean_shuffles(
            stage(spark, docs, sf_dir), str(stage_table)
        )
        if previous_table:
            previous_table.discard()
        previous_table = stage_table
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table of packed pieces"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with working_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
