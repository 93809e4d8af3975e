"""Exact deduplication using a three-stage aggregation and only built-in Spark functions.

Duplicates are aggregated within each task, then by salt, and finally globally. This limits skew:
even a text that makes up a third of the corpus sends at most ``NUM_SALTS`` rows to one task.
Every stage groups by both content and digest.

Text comparison is ASCII case-insensitive, and null text is treated as empty. Each duplicate group
keeps its largest ``doc_id``; a null id is kept only if every id in the group is null.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus import select_one_per_key, doc_id_as_long, text_or_empty
from streamtally.llm.shuffles import salted_join, materialize_and_clean_shuffles

NUM_SALTS = 1024

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for each input row.

    ``keep_id`` is the id retained for the row's text, and ``group_size`` is the number of rows
    with that text. Rows with the same id and text are counted separately and get identical
    results. Other columns are ignored, and empty input produces empty output.
    """
    groups, dedup_key = _group_duplicates(docs, digest_fn)
    keyed_docs = docs.select(
        doc_id_as_long().alias("doc_id"),
        dedup_key.alias("identity"),
        digest_fn(_normalized_text()).alias("digest"),
        F.spark_partition_id().alias("task"),
    )
    return salted_join(
        keyed_docs, groups, ["identity"], ["doc_id", "task"], counts=groups
    ).select(
        "doc_id",
        "keep_id",
        F.col("count").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns unchanged."""
    groups, dedup_key = _group_duplicates(docs, digest_fn)
    # Wrap the id in a struct so that null values compare equal in the join.
    retained_keys = groups.select("identity", F.struct("keep_id").alias("id"))
    key_exprs = {
        "identity": dedup_key,
        "id": F.struct(doc_id_as_long().alias("keep_id")),
    }
    return select_one_per_key(docs, key_exprs, retained_keys)


def _normalized_text() -> Column:
    return F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)


def _group_duplicates(
    docs: DataFrame, digest_fn: DigestFunction
) -> tuple[DataFrame, Column]:
    """Return ``(identity, keep_id, count)`` per distinct text, and the ``identity`` expression.

    ``identity`` is the deduplication key. If there are no hash collisions it is the digest, which
    avoids shuffling the texts again. Otherwise it falls back to the normalized text.
    """
    salted = docs.select(
        doc_id_as_long().alias("doc_id"),
        _normalized_text().alias("content"),
        (F.spark_partition_id() % NUM_SALTS).alias("salt"),
    ).withColumn("digest", digest_fn(F.col("content")))
    # Each task has a single salt, so map-side partial aggregation serves as the local stage.
    salted_groups = salted.groupBy("digest", "content", "salt").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("count")
    )
    global_groups = salted_groups.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("count").alias("count")
    )

    def materialize_groups(key_col: str) -> DataFrame:
        return materialize_and_clean_shuffles(
            global_groups.select(F.col(key_col).alias("identity"), "keep_id", "count")
        )

    groups = materialize_groups("digest")
    texts_per_digest = groups.groupBy("identity").count()
    if texts_per_digest.where(F.col("count") > 1).isEmpty():
        return groups, digest_fn(_normalized_text())
    return materialize_groups("content"), _normalized_text()
