"""Strict JSON parsing that only accepts fields matching their declared type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session config that allows duplicate JSON keys, keeping the last value for each key.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_VARIANT_TYPES = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT"}


def parse_json_with_sentinel(raw_col: str) -> Column:
    """Parse ``raw_col`` into a variant array ``[value, hash]``, using its hash as a sentinel.

    Spark's parser ignores trailing content after the first JSON value. Wrapping the input forces
    it to read up to the sentinel, which is the second element only if the input is a single value.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            raw_col,
            F.lit(","),
            F.xxhash64(raw_col).cast("string"),
            F.lit("]"),
        )
    )


def is_single_json_value(parsed_col: str, raw_col: str) -> Column:
    """Check whether ``raw_col`` contains exactly one JSON value.

    ``parsed_col`` must hold the result of ``parse_json_with_sentinel(raw_col)``.
    """
    return F.try_variant_get(parsed_col, "$[1]", "bigint") == F.xxhash64(raw_col)


def get_typed_field(parsed_col: str, field_name: str, field_type: str) -> Column:
    """Extract a top-level ``string``, ``int`` or ``bigint`` field.

    Returns null if the field is missing or has a different type.
    """
    path = f"$[0].{field_name}"
    actual_type = F.schema_of_variant(F.try_variant_get(parsed_col, path, "variant"))
    return F.when(
        actual_type == _VARIANT_TYPES[field_type],
        F.try_variant_get(parsed_col, path, field_type),
    )
