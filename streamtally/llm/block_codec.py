"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). All integers are
little-endian. Each block of ``BLOCK_SIZE`` values has the following layout:

    base         4 bytes             block minimum, subtracted from each value to get its delta
    width        1 byte              bit width of the delta at the chosen percentile
    count        1 byte              number of exceptions (deltas wider than ``width``)
    high_bytes   1 byte              bytes needed for the largest exception's bits above ``width``
    low bits     16 * width bytes    bit-packed deltas, least significant bit first
    exceptions   count * (1 + high_bytes) bytes: position in the block, then the high bits
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from streamtally.llm.ragged import RaggedArray, lengths_to_offsets

BLOCK_SIZE = 128
BIT_WIDTH_PERCENTILE = 90.0
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("count", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = BIT_WIDTH_PERCENTILE
) -> RaggedArray:
    """Encode ``values`` as one byte array per block, padding the last block with the last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    bases = blocks.min(axis=1)
    blocks -= bases[:, None]
    sorted_deltas = np.sort(blocks, axis=1)
    widths = _bit_lengths(
        sorted_deltas[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
    )
    high_bytes = (_bit_lengths(sorted_deltas[:, -1]) - widths + 7) // 8
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_indices, positions = np.nonzero(blocks > masks)
    high_bits = blocks[block_indices, positions] >> widths[block_indices]
    exception_counts = np.bincount(block_indices, minlength=len(blocks))
    blocks &= masks

    headers = np.rec.fromarrays(
        [bases, widths, exception_counts, high_bytes], dtype=_HEADER_DTYPE
    )
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * widths
        + exception_counts * (1 + high_bytes)
    )
    block_starts = offsets[:-1]
    buffer = np.zeros(offsets[-1], np.uint8)
    buffer[_header_offsets(block_starts)] = np.frombuffer(headers.tobytes(), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        _low_bits_view(buffer, width)[block_starts[has_width]] = _pack_bits(
            blocks[has_width], width
        )
    exception_offsets = _exception_offsets(block_starts, headers)
    buffer[exception_offsets] = positions
    for byte in range(4):
        has_byte = high_bytes[block_indices] > byte
        buffer[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return RaggedArray(buffer, offsets)


def decode_blocks(encoded: RaggedArray) -> np.ndarray:
    """Decode blocks into a flat array of values, including any padding."""
    buffer = encoded.values
    block_starts = encoded.starts
    headers = buffer[_header_offsets(block_starts)].view(_HEADER_DTYPE)
    widths = headers["width"]
    blocks = np.zeros((len(encoded), BLOCK_SIZE), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        blocks[has_width] = _unpack_bits(
            _low_bits_view(buffer, width)[block_starts[has_width]], width
        )
    block_indices = np.repeat(np.arange(len(encoded)), headers["count"])
    exception_offsets = _exception_offsets(block_starts, headers)
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    for byte in range(4):
        has_byte = headers["high_bytes"][block_indices] > byte
        high_bits[has_byte] |= (
            buffer[exception_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_indices, buffer[exception_offsets]] |= (
        high_bits << widths[block_indices]
    )
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _header_offsets(block_starts: np.ndarray) -> np.ndarray:
    return (block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()


def _low_bits_view(buffer: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the low bits of a ``width``-bit block at offset ``i``."""
    after_header = buffer[_HEADER_DTYPE.itemsize :]
    return sliding_window_view(
        after_header, BLOCK_SIZE // 8 * width, writeable=buffer.flags.writeable
    )


def _exception_offsets(block_starts: np.ndarray, headers: np.ndarray) -> np.ndarray:
    exception_indices = RaggedArray.ranges(
        np.zeros_like(block_starts), headers["count"]
    )
    block_indices = exception_indices.owners()
    section_starts = (
        block_starts
        + _HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * headers["width"].astype(np.int64)
    )
    return section_starts[block_indices] + exception_indices.values * (
        1 + headers["high_bytes"][block_indices]
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack blocks, vectorizing over groups of 32 values, which each fill ``width`` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 32)
        words[word_index] |= lane << shift
        if shift + width > 32:
            words[word_index + 1] |= lane >> (32 - shift)
    return words.T.ravel().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.ravel().view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_index in range(32):
        word_index, shift = divmod(lane_index * width, 32)
        lanes[lane_index] = words[word_index] >> shift
        if shift + width > 32:
            lanes[lane_index] |= words[word_index + 1] << (32 - shift)
    lanes &= np.uint32((1 << width) - 1)
    return lanes.T.reshape(len(packed), BLOCK_SIZE)
