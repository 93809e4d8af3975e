"""Corpus table definitions, row keys and key-based deduplication helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality bigint, toxic bigint")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

# Columns produced by ``row_key``.
ROW_KEY = ["key_id", "key_hash"]
ROW_KEY_SCHEMA = "key_id bigint, key_hash bigint"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def doc_id_as_long() -> Column:
    return F.col("doc_id").cast("long")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id_as_long().alias("doc_id"), text_or_empty().alias("text"))


def row_key() -> dict[str, Column]:
    """Return a composite key that identifies a row even if its id is null or duplicated.

    Rows share a key only if both id and text match. Keys sort by id, with nulls last.
    """
    return {
        "key_id": F.coalesce(doc_id_as_long(), F.lit(2**63 - 1)),
        "key_hash": F.xxhash64(doc_id_as_long(), text_or_empty()),
    }


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | None = None
) -> DataFrame:
    """Return the first row for each key.

    Each task deduplicates locally before the shuffle, and a subsequent join on the same keys
    reuses the partitioning.
    """
    window = Window.partitionBy(*keys).orderBy(
        keys[0] if order_by is None else order_by
    )
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.where(F.col("_place") == 1).drop("_place")


def select_one_per_key(
    docs: DataFrame, key_exprs: Mapping[str, Column], selected_keys: DataFrame
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each key in ``selected_keys``."""
    keyed = docs.select(
        F.struct("*").alias("row"), *(key_exprs[name].alias(name) for name in key_exprs)
    )
    deduplicated = deduplicate_by_key(
        keyed, list(key_exprs), F.col("row").dropFields("text").cast("string")
    )
    return deduplicated.join(selected_keys, list(key_exprs), "left_semi").select(
        "row.*"
    )
