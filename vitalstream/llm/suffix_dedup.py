"""Exact substring deduplication across a corpus using suffix arrays.

A whole corpus is too large to suffix-sort on one machine. Texts are split into overlapping segments
and partitioned by minimiser, so all occurrences of a substring land in the same shard. Each task
then sorts its shard's suffixes on disk (``induced_sorting``). A substring is repeated if and only
if its suffix shares a prefix at least that long with an adjacent suffix.
"""

from collections.abc import Iterator
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    when,
)

from vitalstream.llm import arrays, spans, spill
from vitalstream.llm.columns import PassthroughColumns, text_bytes, with_doc_key
from vitalstream.llm.induced_sorting import MemoryBudget, iter_sorted_suffixes
from vitalstream.llm.minimisers import (
    DictionaryCodec,
    TextUnits,
    WindowConfig,
    find_candidate_segments,
    with_spans,
)
from vitalstream.llm.rarity import BATCH_BYTES

MIN_REPEAT_BYTES = 200

# Long enough to be rare, short enough to be shared by about 80 consecutive windows.
# Must be a multiple of 8.
MINIMISER_BYTES = 32

# Shard encoding: 0 is the end-of-text sentinel, 1 separates segments, and byte b is symbol b + 2.
_SEPARATOR, _FIRST_BYTE, _ALPHABET = 1, 2, 258

_SEGMENT_INDEX_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "tag": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "position": pa.int64(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    budget: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first and any within the same document, which may
    overlap. Substrings are matched on the original input and never span documents. Adds ``kept``
    (the remaining UTF-8 bytes, binary because removal may split a character), ``n_bytes``,
    ``n_removed`` and ``removed_spans`` (the maximal removed runs). ``budget`` limits memory use
    per shard.

    Null text is treated as empty, and texts may have any length. Each row is a separate document
    regardless of its id, even a null one, so duplicate rows count as repeats of each other. Empty
    input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must have at least 8 bytes")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = with_doc_key(passthrough.rows)
    repeated_spans = _find_repeated_spans(
        _chunk_texts(keyed, min_bytes), min_bytes, budget
    )

    remove_spans_udf = arrow_udf(
        _remove_byte_spans, f"kept BINARY, removed_spans {spans.SPAN_LIST_TYPE}"
    )
    affected_text = when(col("spans").isNotNull(), text_bytes()).otherwise(lit(b""))
    n_bytes = length(text_bytes()).cast("long")
    result = (
        with_spans(keyed, repeated_spans)
        .withColumn("cut", remove_spans_udf(affected_text, "spans"))
        .withColumns({"kept": coalesce("cut.kept", text_bytes()), "n_bytes": n_bytes})
        .selectExpr("*", "n_bytes - length(kept) AS n_removed", "cut.removed_spans")
    )
    return passthrough.restore(result, "kept", "n_bytes", "n_removed", "removed_spans")


def _chunk_texts(docs: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks so that each ``width``-byte window is in exactly one."""
    texts = docs.select("rank", "tag", text_bytes().alias("text")).filter(
        length("text") >= width
    )
    chunk_offsets = sequence(lit(0), length("text") - width, lit(BATCH_BYTES))
    chunk = substring("text", col("base") + 1, lit(BATCH_BYTES + width - 1))
    return texts.withColumn("base", explode(chunk_offsets)).withColumn("text", chunk)


def _find_repeated_spans(
    texts: DataFrame, width: int, budget: MemoryBudget
) -> DataFrame:
    gram = min(MINIMISER_BYTES, max(8, width // 16 * 8))
    window_config = WindowConfig(
        width, gram, partial(_byte_units, gram=gram), _has_two_earlier_duplicates
    )
    codec = DictionaryCodec(texts)

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with spill.spill_file(0) as shard, spill.spill_file(
            budget.memory_bytes
        ) as index_file:
            with pa.ipc.new_stream(index_file, _SEGMENT_INDEX_SCHEMA) as index_writer:
                for segments in batches:
                    is_duplicate, needs_sort = _classify_segments(segments)
                    yield spans.full_segment_spans(segments.filter(is_duplicate), width)
                    index_writer.write(
                        _append_to_shard(segments.filter(needs_sort), codec, shard)
                    )
            repeat_mask = _repeat_start_mask(shard, width, budget)
            index_file.seek(0)
            for segments in pa.ipc.open_stream(index_file):
                yield _spans_from_mask(segments, repeat_mask, width)

    return find_candidate_segments(texts, window_config, codec).mapInArrow(
        find_partition_spans, spans.SPAN_SCHEMA
    )


def _byte_units(texts: pa.Array, gram: int) -> TextUnits:
    data, offsets = arrays.to_byte_buffer(texts)
    boundaries = np.arange(len(data) + 1, dtype=np.int32)
    ngram_hashes = arrays.hash_ngrams(
        arrays.sliding_uint64(data).copy(), gram // 8, step=8
    )
    return TextUnits(data, boundaries[:-1], boundaries[1:], offsets, ngram_hashes)


def _has_two_earlier_duplicates(counts: dict, segment: bytes, _rank: int) -> bool:
    """Flag copies after the second. Two must be shuffled so the shard also removes the first."""
    counts[segment] = counts.get(segment, 0) + 1
    return counts[segment] > 2


def _classify_segments(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the segments that are exact duplicates and those that need suffix sorting.

    One segment from each run of duplicates is sorted, unless the run makes up its entire bucket.
    """
    is_known_duplicate = segments["packed"].is_null().to_numpy(zero_copy_only=False)
    is_first = arrays.is_run_start(segments["packed"].fill_null(b""))
    run_lengths = np.diff(np.flatnonzero(is_first), append=len(segments))
    copy_counts = np.repeat(run_lengths, run_lengths)
    fills_bucket = (copy_counts > 1) & (
        copy_counts == segments["bucket_size"].to_numpy()
    )
    return (
        is_known_duplicate | (copy_counts > 1),
        is_first & ~is_known_duplicate & ~fills_bucket,
    )


def _append_to_shard(
    segments: pa.RecordBatch, codec: DictionaryCodec, shard: IO[bytes]
) -> pa.RecordBatch:
    """Append segments to the shard file and return index entries with each one's ``position``."""
    texts = codec.unpack(segments["packed"])
    offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
    symbols = (
        np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(np.int16) + _FIRST_BYTE
    )
    symbols[offsets[1:] - 1] = _SEPARATOR
    positions = offsets[:-1] + shard.tell() // symbols.itemsize
    shard.write(symbols.tobytes())
    return segments.append_column("position", pa.array(positions)).select(
        _SEGMENT_INDEX_SCHEMA.names
    )


def _repeat_start_mask(
    shard: IO[bytes], width: int, budget: MemoryBudget
) -> np.ndarray:
    """Return a mask of positions whose next ``width`` symbols also occur elsewhere in the shard."""
    shard.write(np.zeros(1, np.int16).tobytes())
    text = spill.memory_map(shard, np.int16)
    repeat_mask = spill.allocate_zeros(len(text), bool, budget.memory_bytes)
    prev_position = len(text) - 1
    for positions, lcp_lengths in iter_sorted_suffixes(text, _ALPHABET, budget):
        is_match = lcp_lengths >= width
        repeat_mask[positions[is_match]] = True
        repeat_mask[np.append(prev_position, positions[:-1])[is_match]] = True
        prev_position = positions[-1]
    return repeat_mask


def _spans_from_mask(
    segments: pa.RecordBatch, repeat_mask: np.ndarray, width: int
) -> pa.RecordBatch:
    # The position after a segment's last window cannot start a full window, so it terminates runs.
    lengths = segments["windows"].to_numpy() + 1
    offsets = arrays.lengths_to_offsets(lengths)
    flags = repeat_mask[arrays.concat_ranges(segments["position"].to_numpy(), lengths)]
    flags[offsets[1:] - 1] = False
    starts, stops = arrays.find_true_runs(flags)
    segment_indices = arrays.find_item_indices(offsets, starts)
    base = offsets[segment_indices]
    return spans.window_spans(
        segments.take(segment_indices), starts - base, stops - base, width
    )


def _remove_byte_spans(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, span_lists in batches:
        for batch_slice in arrays.slice_by_bytes(texts, BATCH_BYTES):
            removed_spans = [
                spans.merge_spans(doc_spans)
                for doc_spans in span_lists[batch_slice].to_pylist()
            ]
            pairs = zip(texts[batch_slice].to_pylist(), removed_spans)
            deduped_texts = [
                spans.remove_spans(text, runs) if runs else None for text, runs in pairs
            ]
            columns = [
                pa.array(deduped_texts, pa.binary()),
                pa.array(removed_spans, spans.ARROW_SPAN_LIST_TYPE),
            ]
            yield pa.StructArray.from_arrays(columns, ["kept", "removed_spans"])
