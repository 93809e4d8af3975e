"""Encode and decode DataFrames with a SentencePiece model compiled to a transducer.

Rows are processed independently of their ids, without a shuffle. Other columns are ignored, and
empty input gives empty output. Null or empty text produces no tokens. As in the SentencePiece
library, a literal word boundary marker is read as a space, which is the only way a round trip can
change a text.
"""

from __future__ import annotations

import functools

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus import doc_id_as_long, select_texts
from streamtally.llm.encoding import read_tokenizer_file
from streamtally.llm.piece_model import PieceModel
from streamtally.llm.piece_transducer import PieceTransducer
from streamtally.llm.ragged import RaggedArray
from streamtally.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    rebatch_by_size,
    with_columns,
)

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame, model: str | None = None, verify: bool = False
) -> DataFrame:
    """Encode each row as ``(doc_id, n_tokens, token_ids)``, without BOS or EOS tokens.

    If ``verify`` is set, add a ``round_trips`` column: whether the ids decode to the original text.
    """
    definition = read_tokenizer_file(model, DEFAULT_PIECE_MODEL)

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            transducer = _load_transducer(definition)
            ids = transducer.encode(batch["text"])
            columns = {"n_tokens": ids.lengths, "token_ids": ids.to_lists()}
            if verify:
                columns["round_trips"] = pc.equal(transducer.decode(ids), batch["text"])
            yield with_columns(batch.select(["doc_id"]), **columns)

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>"
    return map_batches(
        select_texts(docs), encode_batches, schema + ", round_trips boolean" * verify
    )


def decode_pieces(encoded_df: DataFrame, model: str | None = None) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row to ``(doc_id, text)``.

    A null list is treated as empty. Control pieces are dropped, null or out-of-vocabulary ids map
    to the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    definition = read_tokenizer_file(model, DEFAULT_PIECE_MODEL)

    def decode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, BATCH_BYTES // 4, "token_ids"):
            texts = _load_transducer(definition).decode(
                RaggedArray.from_arrow(batch["token_ids"])
            )
            yield with_columns(batch.select(["doc_id"]), text=texts)

    tokens_df = encoded_df.select(doc_id_as_long().alias("doc_id"), F.col("token_ids"))
    return map_batches(tokens_df, decode_batches, "doc_id bigint, text string")


@functools.lru_cache(maxsize=1)
def _load_transducer(definition: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(definition))
