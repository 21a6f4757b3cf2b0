"""Vectorized NumPy helpers that tasks apply to batches of concatenated texts.

``offsets`` always has ``n + 1`` entries for ``n`` items: item ``i`` spans the half-open range
``[offsets[i], offsets[i + 1])``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers taken from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class WordSpans(NamedTuple):
    """Start and stop byte positions of each word, with offsets that group the words by text."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def is_run_start(values: pa.Array) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[True], differs])[: len(values)]


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of roughly ``max_bytes`` of text each, to bound intermediate array sizes."""
    boundaries = run_offsets(to_byte_buffer(texts)[1][:-1] // max_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte buffer and the offsets for an array of non-null texts."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split the buffer on whitespace into word spans that never cross text boundaries."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    stops = np.flatnonzero(in_word[:-1] & ~continues_word)
    return WordSpans(starts, stops, np.searchsorted(starts, offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing words of any length in 8-byte blocks."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    block_counts = (words.stops - words.starts + 7) // 8
    block_starts = np.repeat(words.starts, block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining = (np.repeat(words.stops, block_counts) - block_starts).astype(np.uint64)
    blocks = sliding_uint64(data)[block_starts] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining * _GOLDEN),
        lengths_to_offsets(block_counts)[:-1],
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int, step: int = 1) -> np.ndarray:
    """Hash the n-gram at each position, with elements ``step`` apart. Trailing n-grams are partial."""
    ngram_hashes = hashes.copy()
    for offset in range(step, ngram_size * step, step):
        ngram_hashes *= _GOLDEN
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
