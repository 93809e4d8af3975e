"""Job counters collected with ``DataFrame.observe`` to avoid an extra scan."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class Counters:
    """Named aggregates over ``df``. Run an action on ``.rows``, then call ``.values()``.

    Counts are exact in a job's final stage. Upstream of a shuffle, rows recomputed after an
    executor failure may be counted twice.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._unobserved = rows
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    def values(self) -> dict:
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes empty stages from the plan, along with their observed metrics.
            return self._unobserved.agg(*self._aggregates).first().asDict()
