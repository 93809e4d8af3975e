"""Small test corpora and reference helpers. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm.encoding import EOS_TOKEN_ID, WORD_TOKENIZER, read_tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"
# Column names that the operators use internally, plus one that looks like a nested field path.
CONFLICTING_COLUMNS = (
    "row key_id key_hash count start end position part identity id digest content salt task size "
    "node sketch kept score n_words repeats token_ids n_tokens anchor _place _lane row.text"
).split()

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a seed-specific word sequence, with a period after about 10% of the words."""
    rng = Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    words = (
        str(word_id).translate(str.maketrans("0123456789", "aetonsirul"))
        for word_id in word_ids
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_text(1, 60)),
    (None, generate_text(2, 60)),
    (None, None),
    (4, generate_text(3, 50)),
    (4, generate_text(3, 50)),
    (5, generate_text(4, 40)),
    (5, generate_text(5, 40)),
    (-(2**63), "One"),
    (2**63 - 1, "oNE"),
    (6, "Straße İ é 😀 漢字 <|endoftext|> \x00 it's 3.14\r\n"),
    (7, generate_text(6, 40_000)),
    (8, "x" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).coalesce(num_partitions)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


@cache
def tokenizer(name: str = WORD_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_buffer(read_tokenizer_file(None, name))


def get_token_ids(text: str | None, name: str = WORD_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def stored_ids(text: str | None) -> bytes:
    """Serialize a document's token IDs, followed by EOS, in the operators' output format."""
    return np.array([*get_token_ids(text), EOS_TOKEN_ID], "<u4").tobytes()
