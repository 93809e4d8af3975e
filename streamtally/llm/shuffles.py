"""Salted joins for skewed keys, and materialization with eager shuffle file cleanup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.session import get_shuffle_partitions
from streamtally.workspace import materialize

ROWS_PER_SALT = 64
# Any key beyond this limit holds less than 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 20_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``left_df`` to ``right_df``, salting skewed keys to spread them across tasks.

    For a skewed key, each left row is salted by the hash of ``salt_columns``, and the right rows
    are replicated for every salt value. ``counts`` optionally supplies a precomputed ``count`` of
    left rows per key. Only the ``MAX_SKEWED_KEYS`` most frequent keys are broadcast and salted.
    """
    keys = list(keys)
    counts = left_df.groupBy(*keys).count() if counts is None else counts
    max_salts = F.lit(4 * get_shuffle_partitions(left_df.sparkSession))
    skewed_keys = F.broadcast(
        counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_SKEWED_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), max_salts).alias("_lanes"),
        )
    )
    n_salts = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, keys, "left").withColumn("_lane", salt).drop("_lanes")
        )

    salted_df = add_salt(left_df, F.pmod(F.xxhash64(*salt_columns), n_salts))
    replicated_df = add_salt(
        right_df, F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def materialize_and_clean_shuffles(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
