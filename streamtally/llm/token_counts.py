"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document is split into leaves at pre-token boundaries. Two segment trees over the leaves sum
their character and token counts. The character tree locates the leaves affected by an edit. Only
those are re-encoded, and the token tree propagates the change to its root, which holds the total.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus import doc_id_as_long, select_texts
from streamtally.llm.encoding import BatchEncoder, encoder_for, read_tokenizer_file
from streamtally.llm.tasks import (
    BATCH_BYTES,
    ROW_OVERHEAD_BYTES,
    Batches,
    map_batches,
    rebatch_by_size,
)

LEAF_CHARS = 128
COUNTED_SCHEMA = (
    "doc_id bigint, text string, n_tokens bigint, encoded_chars bigint, char_tree binary, "
    "token_tree binary"
)


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and the trees ``apply_edits`` needs.

    ``encoded_chars`` is the number of characters tokenized. Null text becomes an empty string with
    zero tokens. Rows are processed independently, regardless of id, without a shuffle. Other
    columns are ignored, and empty input produces empty output.
    """
    tokenizer_definition = read_tokenizer_file(tokenizer)

    def count_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            documents = [
                CountedText.of(doc_id, text, leaf_chars) for doc_id, text in rows
            ]
            yield recount_stale_leaves(documents, encoder_for(tokenizer_definition))

    return map_batches(select_texts(docs), count_batches, COUNTED_SCHEMA)


def apply_edits(
    counted_df: DataFrame,
    edits: DataFrame,
    tokenizer: str | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits to texts counted with the same tokenizer, returning rows in the same schema.

    An edit ``(doc_id, edit_no, position, deleted, inserted)`` replaces ``deleted`` characters at
    the zero-based ``position`` with ``inserted``. Edits are ordered by ``edit_no``, nulls first,
    with ties broken by the other columns. Each applies to the result of the previous one.

    Ranges are clamped to the text. A null position means the end, and a null ``deleted`` or
    ``inserted`` deletes or inserts nothing. An edit applies to every row with its id, and
    duplicate edits are all applied. Edits with a null or unknown id are ignored. Edits are
    streamed, so a document's edits need not all fit in memory.
    """
    tokenizer_definition = read_tokenizer_file(tokenizer)

    def edit_batches(batches: Batches) -> Batches:
        buffer, buffer_size = [], 0
        for document in _iter_edited_documents(batches, leaf_chars):
            buffer.append(document)
            buffer_size += len(document.text) + ROW_OVERHEAD_BYTES
            if buffer_size >= BATCH_BYTES:
                yield recount_stale_leaves(buffer, encoder_for(tokenizer_definition))
                buffer, buffer_size = [], 0
        if buffer:
            yield recount_stale_leaves(buffer, encoder_for(tokenizer_definition))

    changes = edits.where(F.col("doc_id").isNotNull()).select(
        doc_id_as_long().alias("doc_id"),
        "edit_no",
        F.col("position").cast("long"),
        F.col("deleted").cast("long"),
        F.col("inserted").alias("text"),
    )
    states = counted_df.select("doc_id", "text", "char_tree", "token_tree")
    changelog = (
        states.unionByName(changes, allowMissingColumns=True)
        .repartition(F.coalesce("doc_id", F.xxhash64("text")))
        .sortWithinPartitions(
            "doc_id",
            F.col("char_tree").isNull(),
            "edit_no",
            "position",
            "deleted",
            "text",
        )
    )
    return map_batches(changelog.drop("edit_no"), edit_batches, COUNTED_SCHEMA)


class SumTree:
    """An array-backed segment tree: node i sums nodes 2i and 2i + 1, and the leaves come last."""

    def __init__(self, nodes: Sequence[int] | bytes):
        self.nodes = array("i", nodes)
        self.width = len(self.nodes) // 2

    @classmethod
    def over(cls, leaves: Sequence[int]) -> SumTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        levels = [[*leaves, *[0] * (width - len(leaves))]]
        while len(level := levels[-1]) > 1:
            levels.append(list(map(int.__add__, level[::2], level[1::2])))
        return cls([0, *chain.from_iterable(reversed(levels))])

    @property
    def total(self) -> int:
        return self.nodes[1]

    def leaves(self) -> list[int]:
        return self.nodes[self.width :].tolist()

    def put(self, leaf: int, value: int) -> None:
        node = self.width + leaf
        delta = value - self.nodes[node]
        while node and delta:
            self.nodes[node] += delta
            node //= 2

    def span(self, leaf: int) -> tuple[int, int]:
        """Return the exclusive and inclusive prefix sums at ``leaf``."""
        node, prefix_sum = self.width + leaf, 0
        leaf_value = self.nodes[node]
        while node > 1:
            prefix_sum += self.nodes[node - 1] * (node % 2)
            node //= 2
        return prefix_sum, prefix_sum + leaf_value

    def find(self, offset: int) -> int:
        """Return the leaf whose span contains ``offset``, or the nearest non-empty leaf."""
        node = 1
        offset = min(max(offset, 0), self.total - 1)
        while node < self.width:
            node *= 2
            if offset >= self.nodes[node]:
                offset -= self.nodes[node]
                node += 1
        return node - self.width


class CountedText:
    """A text with its character and token trees, and the ``stale`` leaves that need recounting."""

    def __init__(
        self,
        doc_id: int | None,
        text: str,
        char_tree: SumTree,
        token_tree: SumTree,
        leaf_chars: int,
    ):
        self.doc_id = doc_id
        self.text = text
        self.chars = char_tree
        self.tokens = token_tree
        self.stale: set[int] = set()
        # Leaves end where whitespace begins, so a boundary depends only on its two neighbours.
        self._leaf = re.compile(
            rf"(?s).{{1,{leaf_chars}}}.*?(?:(?<=\S)(?=[ \t-\r])|\Z)"
        )

    @classmethod
    def of(
        cls, doc_id: int | None, text: str, leaf_chars: int = LEAF_CHARS
    ) -> CountedText:
        document = cls(doc_id, "", SumTree.over([]), SumTree.over([]), leaf_chars)
        document.edit(0, 0, text)
        return document

    def edit(
        self, position: int | None, deleted: int | None, inserted: str | None
    ) -> None:
        size, inserted = len(self.text), inserted or ""
        position = size if position is None else position
        start = min(max(position, 0), size)
        end = min(max(position + (deleted or 0), start), size)
        # Include one extra character on each side so the outer leaf boundaries stay valid.
        first = self.chars.find(start - 1)
        last = self.chars.find(end)
        region_start = self.chars.span(first)[0]
        region_end = self.chars.span(last)[1]
        region = self.text[region_start:start] + inserted + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]

        sizes = list(map(len, self._leaf.findall(region)))
        n_leaves = last - first + 1
        if len(sizes) > n_leaves + 1:
            self._widen(first, last, sizes)
            return
        sizes += [0] * (n_leaves - len(sizes))
        for leaf, value in enumerate(
            [*sizes[: n_leaves - 1], sum(sizes[n_leaves - 1 :])], first
        ):
            self.chars.put(leaf, value)
            self.stale.add(leaf)

    def stale_texts(self) -> Iterator[str]:
        next_leaf, end = None, 0
        for leaf in sorted(self.stale):
            start = end if leaf == next_leaf else self.chars.span(leaf)[0]
            next_leaf = leaf + 1
            end = start + self.chars.nodes[self.chars.width + leaf]
            yield self.text[start:end]

    def settle(self, counts: Iterator[int]) -> None:
        """Store token counts, given in ``stale_texts`` order, and clear the stale set."""
        for leaf, count in zip(sorted(self.stale), counts):
            self.tokens.put(leaf, count)
        self.stale.clear()

    def _widen(self, first: int, last: int, sizes: list[int]) -> None:
        """Rebuild both trees when a region needs more leaves, preserving counts outside it."""
        stale_flags = (leaf in self.stale for leaf in range(self.chars.width))
        leaves = list(zip(self.chars.leaves(), self.tokens.leaves(), stale_flags))
        leaves[first : last + 1] = [(size, 0, True) for size in sizes]
        char_counts, token_counts, is_stale = zip(*(leaf for leaf in leaves if leaf[0]))
        self.chars, self.tokens = SumTree.over(char_counts), SumTree.over(token_counts)
        self.stale = {leaf for leaf, flag in enumerate(is_stale) if flag}


def recount_stale_leaves(
    documents: list[CountedText], encoder: BatchEncoder
) -> pa.RecordBatch:
    """Encode the stale leaves of all documents in one call, and return the documents as rows."""
    stale_texts = [list(document.stale_texts()) for document in documents]
    token_ids = encoder.encode_pieces(
        pa.array(list(chain.from_iterable(stale_texts)), pa.string())
    )
    counts = iter(token_ids.lengths.tolist())
    for document, leaf_texts in zip(documents, stale_texts):
        document.settle(islice(counts, len(leaf_texts)))
    return pa.record_batch(
        {
            "doc_id": pa.array([document.doc_id for document in documents], pa.int64()),
            "text": [document.text for document in documents],
            "n_tokens": [document.tokens.total for document in documents],
            "encoded_chars": [sum(map(len, leaf_texts)) for leaf_texts in stale_texts],
            "char_tree": [document.chars.nodes.tobytes() for document in documents],
            "token_tree": [document.tokens.nodes.tobytes() for document in documents],
        }
    )


def _iter_edited_documents(batches: Batches, leaf_chars: int) -> Iterator[CountedText]:
    """Yield edited documents from rows sorted by id, with each id's documents before its edits."""
    current_docs: list[CountedText] = []
    for batch in rebatch_by_size(batches):
        for doc_id, text, char_tree, token_tree, position, deleted in zip(
            *batch.to_pydict().values()
        ):
            if current_docs and (doc_id is None or doc_id != current_docs[0].doc_id):
                yield from current_docs
                current_docs = []
            if char_tree is None:
                for document in current_docs:
                    document.edit(position, deleted, text)
            else:
                trees = SumTree(char_tree), SumTree(token_tree)
                current_docs.append(CountedText(doc_id, text, *trees, leaf_chars))
    yield from current_docs
