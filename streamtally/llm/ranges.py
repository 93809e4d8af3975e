"""Range-partition a corpus by id so that partitions hold roughly equal amounts of text.

``repartitionByRange`` balances rows instead of bytes, and samples different boundaries on every
run. These boundaries depend only on the documents, so downstream outputs are reproducible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus import select_texts
from streamtally.llm.tasks import ROW_OVERHEAD_BYTES
from streamtally.operators.ordered import slice_index

RANGE_BYTES = 4 * 1024 * 1024
# At this limit, ranges grow in size rather than number. It also caps the boundary sample size.
MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 16


def position() -> Column:
    """Return the corpus sort key: id with nulls first, then a hash of the text as a tiebreaker."""
    has_id = F.col("doc_id").isNotNull().cast("long")
    return F.array(
        has_id, F.coalesce("doc_id", F.lit(0)), F.shiftright(F.xxhash64("text"), 1)
    )


@dataclass(frozen=True)
class IdRanges:
    """Partition boundaries, stored as the sort key of the first row in each range."""

    starts: list[tuple[int, ...]]

    @classmethod
    def of(cls, texts: DataFrame, range_bytes: int = RANGE_BYTES) -> IdRanges:
        """Compute partition boundaries from a deterministic sample weighted by row size."""
        row_size = (F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        )
        sizes_df = texts.select(position().alias("position"), row_size)
        total_bytes, min_key = sizes_df.agg(F.sum("size"), F.min("position")).first()
        starts = {tuple(min_key or (0, 0, 0))}
        n_ranges = min(math.ceil((total_bytes or 0) / range_bytes), MAX_RANGES)
        if n_ranges > 1:
            bytes_per_sample = F.lit(
                math.ceil(total_bytes / n_ranges / _SAMPLES_PER_RANGE)
            )
            samples = (
                sizes_df.where(
                    F.pmod(F.xxhash64("position"), bytes_per_sample) < F.col("size")
                )
                .groupBy(
                    *(F.col("position")[index].alias(f"p{index}") for index in range(3))
                )
                .agg(F.sum(F.greatest("size", bytes_per_sample)).alias("weight"))
                .toArrow()
                .sort_by([(f"p{index}", "ascending") for index in range(3)])
            )
            weights = samples["weight"].to_numpy()
            partition_ids = np.floor(
                (weights.cumsum() - weights) / max(weights.sum(), 1) * n_ranges
            )
            boundaries = samples.drop_columns("weight").take(
                np.flatnonzero(np.diff(partition_ids)) + 1
            )
            starts.update(zip(*boundaries.to_pydict().values()))
        return cls(sorted(starts))

    def part_of(self, sort_key: Column) -> Column:
        """Return the partition id for a sort key, or -1 if it precedes the first range."""
        return slice_index(sort_key, self.starts) - 1

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition using the ``part`` column as the partition id."""
        return df.repartitionById(len(self.starts), "part")


def range_partition_by_id(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``(part, doc_id, text)`` with one sorted partition per id range, numbered ``part``."""
    texts = select_texts(docs)
    ranges = IdRanges.of(texts, range_bytes)
    keyed_df = texts.withColumn("position", position())
    partitioned_df = ranges.dealt(
        keyed_df.withColumn("part", ranges.part_of(F.col("position")))
    )
    return partitioned_df.sortWithinPartitions("position").select(
        "part", "doc_id", "text"
    )
