"""SentencePiece text normalisation, implemented as two transducers vectorized over a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamtally.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from streamtally.llm.ragged import RaggedArray

_SPACE = ord(" ")
_AFTER_OTHER, _AFTER_SPACE, _AT_START = range(3)


def normalise(model: PieceModel, texts: pa.Array) -> RaggedArray:
    """Return normalised bytes for the lexicon, using a space as the word boundary marker."""
    if model.character_map:
        texts = _to_string_array(
            _apply_character_map(model.character_map, RaggedArray.from_bytes(texts))
        )
    normalised = pc.replace_substring(
        _to_string_array(_normalise_whitespace(model, texts)), WORD_BOUNDARY_MARKER, " "
    )
    return RaggedArray.from_bytes(
        pc.ascii_rtrim(normalised, " ") if model.collapses_spaces else normalised
    )


def _to_string_array(text_bytes: RaggedArray) -> pa.Array:
    return text_bytes.to_binary().view(pa.string())


def _normalise_whitespace(model: PieceModel, texts: pa.Array) -> RaggedArray:
    """Add a prefix space and collapse repeated spaces, as configured by the model.

    The transducer's state depends only on the previous byte. Given the state and whether the
    current byte is a space, it emits nothing (0), the byte (1), or a space and the byte (2).
    """
    start_action = 1 + model.adds_prefix
    actions = [[1, 1], [1, 1], [start_action, start_action]]
    if model.collapses_spaces:
        actions = [[1, 0], [2, 0], [start_action, 0]]
        texts = pc.ascii_ltrim(texts, " ")
    text_bytes = RaggedArray.from_bytes(texts)
    is_space = (text_bytes.values == _SPACE).view(np.uint8)
    states = np.append(np.uint8(_AT_START), is_space * np.uint8(_AFTER_SPACE))
    states[text_bytes.offsets] = _AT_START
    emit_counts = np.array(actions, np.uint8).take(2 * states[:-1] + is_space)
    deletions = np.flatnonzero(emit_counts == 0)
    insertions = np.flatnonzero(emit_counts == 2)
    filtered_bytes = np.delete(text_bytes.values, deletions)
    values = np.insert(
        filtered_bytes, insertions - np.searchsorted(deletions, insertions), _SPACE
    )
    offset_deltas = np.searchsorted(insertions, text_bytes.offsets) - np.searchsorted(
        deletions, text_bytes.offsets
    )
    return RaggedArray(values, text_bytes.offsets + offset_deltas)


def _apply_character_map(character_map: bytes, text_bytes: RaggedArray) -> RaggedArray:
    """Replace leftmost-longest matches of the character map, leaving other bytes unchanged.

    The serialized map contains the trie size, the trie, and the null-terminated replacements.
    """
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, offset=4)
    replacements = np.frombuffer(character_map, np.uint8, offset=4 + trie_size)
    match_lengths, repl_offsets = _find_longest_matches(units, text_bytes)

    output_sizes = np.ones(len(match_lengths), np.int64)
    match_starts = []
    match_end = 0
    candidates = np.flatnonzero(match_lengths)
    for start, length in zip(candidates.tolist(), match_lengths[candidates].tolist()):
        if start >= match_end:
            match_end = start + length
            output_sizes[start:match_end] = 0
            match_starts.append(start)
    repl_ends = np.flatnonzero(replacements == 0)
    output_sizes[match_starts] = (
        repl_ends[repl_ends.searchsorted(repl_offsets[match_starts])]
        - repl_offsets[match_starts]
    )
    source_offsets = len(replacements) + np.arange(len(output_sizes))
    source_offsets[match_starts] = repl_offsets[match_starts]
    indices = RaggedArray.ranges(source_offsets, output_sizes).merged(
        text_bytes.offsets
    )
    return RaggedArray(
        np.concatenate([replacements, text_bytes.values])[indices.values],
        indices.offsets,
    )


def _find_longest_matches(
    units: np.ndarray, text_bytes: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and replacement offset of the longest match starting at each byte.

    ``units`` is a double-array trie. Each unit stores a label in bits 0 to 7, an end-of-match flag
    in bit 8, and the child offset from bit 10 up, scaled by bit 9. Bit 31 marks a leaf value.
    """

    def get_child_offset(unit: np.ndarray) -> np.ndarray:
        return unit >> 10 << ((unit & 0x200) >> 6)

    n_bytes = len(text_bytes.values)
    match_lengths = np.zeros(n_bytes, np.int32)
    repl_offsets = np.zeros(n_bytes, np.int32)
    starts = np.arange(n_bytes)
    row_ends = text_bytes.offsets[1:][text_bytes.owners()]
    states = np.full(n_bytes, get_child_offset(units[0]))
    depth = 0
    while len(starts):
        byte = text_bytes.values[starts + depth]
        unit = units[states ^ byte]
        has_arc = unit & 0x800000FF == byte
        starts, states, unit = (
            starts[has_arc],
            (states ^ byte ^ get_child_offset(unit))[has_arc],
            unit[has_arc],
        )
        depth += 1
        is_final = unit & 0x100 > 0
        match_lengths[starts[is_final]] = depth
        repl_offsets[starts[is_final]] = units[states[is_final]] & 0x7FFFFFFF
        is_active = starts + depth < row_ends[starts]
        starts = starts[is_active]
        states = states[is_active]
    return match_lengths, repl_offsets
