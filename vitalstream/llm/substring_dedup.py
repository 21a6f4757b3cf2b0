"""Cross-document passage deduplication using super-k-mer partitioning.

Consecutive word windows that share a minimiser are shuffled to its bucket as one packed string.
Within each bucket, words are dictionary-encoded and the windows sorted, so matching is exact and
unaffected by hash collisions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from vitalstream.llm import arrays, spans
from vitalstream.llm.columns import PassthroughColumns, text_bytes, with_doc_key
from vitalstream.llm.minimisers import (
    DictionaryCodec,
    TextUnits,
    WindowConfig,
    find_candidate_segments,
    with_spans,
)
from vitalstream.llm.rarity import BATCH_BYTES
from vitalstream.llm.staging import materialize
from vitalstream.operators.barriers import flatten

WINDOW_WORDS = 50

# Long enough to be rare in any language, short enough to be shared by about 20 consecutive windows.
MINIMISER_WORDS = 8

# Approximate number of segments a task sorts at once. Larger buckets use a Spark aggregation.
SEGMENTS_PER_SORT = 5_000

_ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    segments_per_sort: int = SEGMENTS_PER_SORT,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and repeats within a single document are kept. Each word is removed along with
    its trailing whitespace; the rest of ``text`` is unchanged. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (in words).

    Null text stays null and, like empty text, has no words. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Null ids sort last.
    Texts are never truncated. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = with_doc_key(passthrough.rows)
    texts = keyed.select(
        "rank", "tag", lit(0).alias("base"), text_bytes().alias("text")
    )
    repeated_spans = _find_repeated_spans(texts, window, segments_per_sort)

    schema = f"kept BINARY, n_words BIGINT, n_removed BIGINT, removed_spans {spans.SPAN_LIST_TYPE}"
    removal_col = arrow_udf(_remove_word_spans, schema)(text_bytes(), "spans")
    # Without this barrier, a downstream filter would re-evaluate the UDF in a second Python worker.
    result = flatten(with_spans(keyed, repeated_spans), removal_col)
    text = coalesce(col("kept").cast("string"), "text")
    return passthrough.restore(result.withColumn("text", text), *_ADDED_COLUMNS)


def _find_repeated_spans(
    texts: DataFrame, width: int, segments_per_sort: int
) -> DataFrame:
    gram = min(MINIMISER_WORDS, (width + 1) // 2)
    window_config = WindowConfig(
        width, gram, partial(_word_units, gram=gram), _has_earlier_duplicate
    )
    codec = DictionaryCodec(texts)

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in _rebatch_by_bucket(batches, segments_per_sort):
            is_duplicate = _later_duplicate_mask(segments)
            is_oversized = segments["bucket_size"].to_numpy() > segments_per_sort
            yield _mark_decided(
                spans.full_segment_spans(segments.filter(is_duplicate), width)
            )
            yield _mark_decided(
                _find_duplicate_window_spans(
                    segments.filter(~is_duplicate & ~is_oversized), codec, width
                )
            )
            yield from _explode_windows(
                segments.filter(~is_duplicate & is_oversized), codec, width
            )

    segments = find_candidate_segments(texts, window_config, codec)
    candidates = materialize(
        segments.mapInArrow(
            find_partition_spans, f"{spans.SPAN_SCHEMA}, undecided BINARY"
        )
    )
    windows = candidates.filter("undecided IS NOT NULL")
    first_ranks = materialize(
        windows.groupBy("undecided").agg(F.min("rank").alias("first_rank"))
    )
    duplicates = windows.join(first_ranks, "undecided").filter("rank > first_rank")
    return candidates.filter("undecided IS NULL").unionByName(
        duplicates.drop("first_rank")
    )


def _word_units(texts: pa.Array, gram: int) -> TextUnits:
    data, offsets = arrays.to_byte_buffer(texts)
    words = arrays.split_words(data, offsets)
    return TextUnits(
        data, *words, arrays.hash_ngrams(arrays.hash_words(data, words), gram)
    )


def _has_earlier_duplicate(first_ranks: dict, segment: bytes, rank: int) -> bool:
    first_ranks[segment] = min(rank, first_ranks.get(segment, rank))
    return first_ranks[segment] < rank


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of up to ``2 * size`` segments, splitting only buckets larger than ``size``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), size):
            segments = pa.concat_batches([*pending, batch[start : start + size]])
            last_start = arrays.run_offsets(segments["minimiser"].to_numpy())[-2]
            is_partial = (
                len(segments) - last_start < segments["bucket_size"][-1].as_py() <= size
            )
            pending = [segments[last_start:]] if is_partial else []
            yield segments[:last_start] if is_partial else segments


def _later_duplicate_mask(segments: pa.RecordBatch) -> np.ndarray:
    """Return a mask of segments that exactly duplicate a segment with a smaller rank."""
    rank = segments["rank"].to_numpy()
    is_first = arrays.is_run_start(segments["packed"].fill_null(b""))
    is_known_duplicate = segments["packed"].is_null().to_numpy(zero_copy_only=False)
    return is_known_duplicate | (rank > rank[is_first][np.cumsum(is_first) - 1])


def _find_duplicate_window_spans(
    segments: pa.RecordBatch, codec: DictionaryCodec, width: int
) -> pa.RecordBatch:
    """Return the spans of windows that also occur with a smaller rank in these segments."""
    bucket_sizes = np.diff(arrays.run_offsets(segments["minimiser"].to_numpy()))
    segments = segments.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
    texts = pa.array(codec.unpack(segments["packed"]), pa.large_binary())
    data, offsets = arrays.to_byte_buffer(texts)
    words = arrays.split_words(data, offsets)
    boundaries = np.append(np.column_stack([words.starts, words.stops]), len(data))
    word_ids = (
        arrays.from_byte_buffer(data, boundaries)
        .dictionary_encode()
        .indices.to_numpy()[::2]
    )

    counts = segments["windows"].to_numpy()
    window_starts = arrays.concat_ranges(words.offsets[:-1], counts)
    window_ids = _assign_window_ids(word_ids.astype(np.int64), width)[window_starts]
    rank = np.repeat(segments["rank"].to_numpy(), counts)
    first_rank = np.full(len(boundaries), np.iinfo(np.int64).max)
    np.minimum.at(first_rank, window_ids, rank)

    # Pad each segment with a False flag so that runs cannot merge across segments.
    flag_offsets = arrays.lengths_to_offsets(counts + 1)
    is_duplicate = np.zeros(flag_offsets[-1], bool)
    is_duplicate[arrays.concat_ranges(flag_offsets[:-1], counts)] = (
        rank > first_rank[window_ids]
    )
    starts, stops = arrays.find_true_runs(is_duplicate)
    segment_indices = arrays.find_item_indices(flag_offsets, starts)
    base = flag_offsets[segment_indices]
    return spans.window_spans(
        segments.take(segment_indices), starts - base, stops - base, width
    )


def _assign_window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign a unique id to each distinct window using prefix doubling."""
    prefix_length = 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ids = np.unique(ids[:-step] << 32 | ids[step:], return_inverse=True)[1]
        prefix_length += step
    return ids


def _explode_windows(
    segments: pa.RecordBatch, codec: DictionaryCodec, width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window so that Spark can distribute an oversized bucket across tasks."""
    for start in range(0, len(segments), 100):
        chunk = segments[start : start + 100]
        counts = chunk["windows"].to_numpy()
        window_starts = arrays.concat_ranges(np.zeros_like(counts), counts)
        segment_indices = np.repeat(np.arange(len(chunk)), counts)
        words = [text.split() for text in codec.unpack(chunk["packed"])]
        windows = [
            b" ".join(words[i][pos : pos + width])
            for i, pos in zip(segment_indices, window_starts)
        ]
        span_batch = spans.window_spans(
            chunk.take(segment_indices), window_starts, window_starts + 1, width
        )
        yield span_batch.append_column("undecided", pa.array(windows, pa.binary()))


def _mark_decided(span_batch: pa.RecordBatch) -> pa.RecordBatch:
    return span_batch.append_column("undecided", pa.nulls(len(span_batch), pa.binary()))


def _remove_word_spans(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, span_lists in batches:
        for batch_slice in arrays.slice_by_bytes(texts, BATCH_BYTES):
            data, offsets = arrays.to_byte_buffer(texts[batch_slice])
            words = arrays.split_words(data, offsets)
            removed_spans = [
                spans.merge_spans(doc_spans)
                for doc_spans in span_lists[batch_slice].to_pylist()
            ]
            deduped_texts = [None] * len(removed_spans)
            for i, runs in enumerate(removed_spans):
                if runs:
                    word_starts = words.starts[words.offsets[i] : words.offsets[i + 1]]
                    byte_offsets = np.append(word_starts, offsets[i + 1]) - offsets[i]
                    text = data[offsets[i] : offsets[i + 1]].tobytes()
                    deduped_texts[i] = spans.remove_spans(
                        text, byte_offsets[np.array(runs)].tolist()
                    )
            columns = [
                pa.array(deduped_texts, pa.binary()),
                pa.array(np.diff(words.offsets)),
                pa.array(
                    [
                        sum(stop - start for start, stop in runs)
                        for runs in removed_spans
                    ]
                ),
                pa.array(removed_spans, spans.ARROW_SPAN_LIST_TYPE),
            ]
            yield pa.StructArray.from_arrays(columns, ["kept", *_ADDED_COLUMNS])
