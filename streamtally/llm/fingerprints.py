"""FracMinHash document fingerprints: all shingle hashes below a fixed fraction of the hash range.

These sketches grow with document size and sample the same shingles in every document. As a result,
the sketch of a union is the union of the sketches and, unlike fixed-size sketches, they can detect
a short text contained in a long one (Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash and minimum metagenome covers", 2022).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tasks import Batches, map_batches, rebatch_by_size, with_columns
from streamtally.llm.words import WordBatch


@dataclass(frozen=True)
class ScaledSketch:
    """Builds sketches that sample one in ``scale`` shingles, stored as sorted arrays of hashes.

    Shingling ignores whitespace and ASCII case, and a text shorter than ``shingle_words`` forms a
    single shingle. If no hash is below the threshold, the minimum hash is kept, so a sketch is
    empty only if the text is null or has no words.
    """

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self):
        if min(self.shingle_words, self.scale) < 1:
            raise ValueError("shingle_words and scale must be positive")

    @property
    def threshold(self) -> int:
        return (2**63 - 1) // self.scale

    def of(self, texts: pa.Array) -> pa.Array:
        hashes = WordBatch.of(pc.ascii_lower(texts)).shingle_hashes(self.shingle_words)
        has_shingles = hashes.lengths > 0
        min_hashes = np.minimum.reduceat(hashes.values, hashes.starts[has_shingles])
        thresholds = np.repeat(
            np.maximum(min_hashes, self.threshold), hashes.lengths[has_shingles]
        )
        return hashes.where(hashes.values <= thresholds).as_sets().to_lists()

    def merged(self, first: Column, second: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        union = F.sort_array(F.array_union(first, second))
        return F.filter(
            union, lambda value, index: (value <= self.threshold) | (index == 0)
        )


def fingerprint_documents(
    docs: DataFrame,
    sketch: ScaledSketch = ScaledSketch(),
    text_columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and a ``sketch`` of the ``text`` column for each row.

    ``text_columns`` overrides this default by mapping output sketch names to source text columns.
    Rows are processed independently, regardless of id, with no shuffle. Other columns are ignored,
    and empty input produces empty output.
    """
    text_columns = dict(text_columns or {"sketch": "text"})
    keep = [name for name in keep if name not in text_columns]

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, column=next(iter(text_columns.values()))):
            sketches = {
                name: sketch.of(batch[column]) for name, column in text_columns.items()
            }
            yield with_columns(batch.select(keep), **sketches)

    sketch_columns = (
        F.lit(None).cast("array<bigint>").alias(name) for name in text_columns
    )
    schema = docs.select(*keep, *sketch_columns).schema.toDDL()
    input_columns = dict.fromkeys([*keep, *text_columns.values()])
    return map_batches(docs.select(*input_columns), sketch_batches, schema)


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    overlap = F.size(F.array_intersect(first, second))
    return F.coalesce(
        F.try_divide(overlap, F.size(first) + F.size(second) - overlap), F.lit(1.0)
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that are in ``whole``; 1 if ``part`` is empty.

    For n shingles, the estimate is based on about n / scale hashes, so the contained text needs
    at least a few times ``scale`` words.
    """
    overlap = F.size(F.array_intersect(part, whole))
    return F.coalesce(F.try_divide(overlap, F.size(part)), F.lit(1.0))


def format_sketch(sketch: Column) -> Column:
    """Format a sketch as a colon-separated string of hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ":")
