"""Co-locate identical text windows without shuffling each window individually.

A text is a sequence of units (bytes or words), and a window is a fixed number of them. A window's
minimiser is its smallest n-gram in the corpus's rarity order, so identical windows have the same
minimiser. Consecutive windows usually share a minimiser and form a *segment* (super-k-mer), which
is shuffled as one compressed string. Every window belongs to exactly one segment.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, count, length, sort_array, struct

from vitalstream.llm.arrays import (
    mix64,
    find_item_indices,
    concat_ranges,
    sliding_min,
    split_batches,
)
from vitalstream.llm.columns import DOC_KEY
from vitalstream.llm.rarity import BATCH_BYTES, FIRST_COMMON_KEY, RarityOrder
from vitalstream.llm.staging import hint_merge_join, materialize

_SEGMENT_SCHEMA = (
    "minimiser BIGINT, packed BINARY, rank BIGINT, tag BIGINT, start INT, windows INT, "
    "recurs BOOLEAN"
)

# Size limit of the per-task cache of frequent segments, which avoids shuffling duplicate text.
MAX_CACHED_SEGMENTS = 100_000

# Sample and size limits for training the compression dictionary. The dictionary does not
# affect results.
_SAMPLE_TEXTS = 1_000
_SAMPLE_TEXT_BYTES = 8_192
_DICTIONARY_BYTES = 262_144

_COMPRESSION_LEVEL = 5
_FRAME_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS


class TextUnits(NamedTuple):
    """A batch of texts split into units, with each unit's byte range and the n-gram it starts."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray


class WindowConfig(NamedTuple):
    """Configuration for windows of ``width`` units with minimisers of ``gram`` units.

    ``is_settled(seen, segment, rank)`` returns whether a task's earlier segments already show that
    this entire segment should be removed. It may cache any state about the segment in ``seen``.
    """

    width: int
    gram: int
    units_of: Callable[[pa.Array], TextUnits]
    is_settled: Callable[[dict, bytes, int], bool]


class DictionaryCodec:
    """Deterministic codec for individual short strings, using a corpus-trained dictionary."""

    def __init__(self, texts_df: DataFrame):
        short_df = texts_df.select("text").filter(
            length("text").between(1, _SAMPLE_TEXT_BYTES)
        )
        sample = [bytes(row.text) for row in short_df.take(_SAMPLE_TEXTS)]
        try:
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, sample, k=200, d=6
            )
            self._dictionary = dictionary.as_bytes()
        except zstandard.ZstdError:
            # Not enough sample data to train a dictionary.
            self._dictionary = b""

    def packer(self) -> Callable[[bytes], bytes]:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=512,
            dict_size=len(self._dictionary),
            format=_FRAME_FORMAT,
            write_content_size=True,
        )
        dictionary = zstandard.ZstdCompressionDict(self._dictionary)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return compressor.compress

    def unpack(self, compressed: pa.Array) -> list[bytes]:
        dictionary = zstandard.ZstdCompressionDict(self._dictionary)
        decompress = zstandard.ZstdDecompressor(
            dict_data=dictionary, format=_FRAME_FORMAT
        ).decompress
        return [decompress(segment) for segment in compressed.to_pylist()]


def find_candidate_segments(
    texts_df: DataFrame, config: WindowConfig, codec: DictionaryCodec
) -> DataFrame:
    """Return segments that may contain a duplicate window, partitioned and sorted by minimiser.

    ``texts_df`` has ``rank``, ``tag``, a binary ``text`` and ``base``, the index of the text's
    first unit in its document. Each segment has the ``start`` of its first window, its number of
    ``windows``, and ``bucket_size``, the number of segments sharing its minimiser. Identical
    segments are adjacent and ordered by rank. Segments already marked for removal by
    ``config.is_settled`` have a null ``packed`` and are spread across all partitions.
    """
    order = RarityOrder(texts_df, lambda batch: config.units_of(batch).grams)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, seen = codec.packer(), {}
        for batch in split_batches(batches, BATCH_BYTES):
            yield _build_segment_batch(batch, config, order, compress, seen)
            if len(seen) > MAX_CACHED_SEGMENTS:
                seen.clear()

    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    return (
        texts_df.select("rank", "tag", "base", "text")
        .sortWithinPartitions("rank", "tag", "base")
        .mapInArrow(build_segments, _SEGMENT_SCHEMA)
        .withColumn("bucket_size", count("*").over(Window.partitionBy("minimiser")))
        .filter("bucket_size > 1 OR recurs OR packed IS NULL")
        .drop("recurs")
        .sortWithinPartitions("minimiser", "packed", "rank")
    )


def with_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add each document's sorted ``spans`` (at most one per window), or null if it has none."""
    spans = sort_array(collect_set(struct("start", "stop"))).alias("spans")
    return docs.join(
        hint_merge_join(materialize(spans_df.groupBy(DOC_KEY).agg(spans))),
        DOC_KEY,
        "left",
    )


def _build_segment_batch(
    batch: pa.RecordBatch,
    config: WindowConfig,
    order: RarityOrder,
    compress: Callable[[bytes], bytes],
    seen: dict,
) -> pa.RecordBatch:
    units = config.units_of(batch["text"])
    minimisers, first, window_counts, recurs = _find_minimiser_runs(
        order.keys(units.grams), units.offsets, config
    )
    text_indices = find_item_indices(units.offsets, first)
    rank, tag, base = (
        batch[name].to_numpy()[text_indices] for name in ("rank", "tag", "base")
    )
    start = base + first - units.offsets[text_indices]

    data = units.data.tobytes()
    bounds = zip(
        units.starts[first].tolist(),
        units.stops[first + window_counts + config.width - 2],
    )
    segments = [data[low:high] for low, high in bounds]
    is_duplicate = np.zeros(len(segments), bool)
    # A minimiser is a common n-gram only if every n-gram in the window is common.
    for i in np.flatnonzero(minimisers >= FIRST_COMMON_KEY).tolist():
        is_duplicate[i] = config.is_settled(seen, segments[i], rank[i])
    salt_keys = mix64(mix64(rank.view(np.uint64)) + (tag + start).view(np.uint64))
    compressed = [
        None if skip else compress(text)
        for text, skip in zip(segments, is_duplicate.tolist())
    ]
    return pa.record_batch(
        {
            "minimiser": np.where(is_duplicate, salt_keys, minimisers).view(np.int64),
            "packed": pa.array(compressed, pa.binary()),
            "rank": rank,
            "tag": tag,
            "start": start.astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "recurs": recurs,
        }
    )


def _find_minimiser_runs(
    keys: np.ndarray, offsets: np.ndarray, config: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Return each segment's minimiser, first window, window count and whether the minimiser recurs.

    Two windows in a segment can be identical only if the minimiser reappears after the first one.
    """
    ngrams_per_window = config.width - config.gram + 1
    minimisers = sliding_min(keys, ngrams_per_window)
    ends = np.maximum(offsets[1:] - config.width + 1, offsets[:-1])
    change_points = np.flatnonzero(minimisers[1:] != minimisers[:-1]) + 1
    bounds = np.sort(np.concatenate([change_points, offsets, ends]))
    first = bounds[:-1][np.diff(bounds) > 0]
    stop = bounds[1:][np.diff(bounds) > 0]
    is_within_text = first < ends[find_item_indices(offsets, first)]
    first = first[is_within_text]
    stop = stop[is_within_text]

    # Periodic text has the same minimiser throughout, so split long runs into chunks.
    n_chunks = -((first - stop) // config.width)
    first = np.repeat(first, n_chunks) + config.width * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    stop = np.minimum(np.repeat(stop, n_chunks), first + config.width)
    occurrences = np.flatnonzero(keys[ngrams_per_window - 1 :] == minimisers)
    recurs = np.searchsorted(occurrences, first, side="right") < np.searchsorted(
        occurrences, stop
    )
    return minimisers[first], first, stop - first, recurs
