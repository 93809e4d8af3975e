"""Approximate aggregations that use bounded memory regardless of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

DEFAULT_PERCENTILES = (50, 90, 99)


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_PRECISION
    )


def approx_percentile_map(
    column: Column, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> Column:
    """Return a map from each percentile (0-100) to its approximate value."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(column, quantiles, _PERCENTILE_ACCURACY)
    return F.map_from_arrays(F.lit(list(percentiles)), estimates)
