"""Helpers for building, merging and removing spans of document text."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Spans are half-open intervals [start, stop) of zero-based unit indices.
SPAN_SCHEMA = "rank BIGINT, tag BIGINT, start INT, stop INT"
SPAN_LIST_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"
ARROW_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

Span = tuple[int, int]


def window_spans(
    segments: pa.RecordBatch, first: np.ndarray | int, stop: np.ndarray, width: int
) -> pa.RecordBatch:
    """Return the span covered by each segment's windows from ``first`` to ``stop`` (exclusive)."""
    start = segments["start"].to_numpy()
    return pa.record_batch(
        {
            "rank": segments["rank"],
            "tag": segments["tag"],
            "start": (start + first).astype(np.int32),
            "stop": (start + stop + width - 1).astype(np.int32),
        }
    )


def full_segment_spans(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    return window_spans(segments, 0, segments["windows"].to_numpy(), width)


def merge_spans(spans: Iterable[dict] | None) -> list[Span]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[Span] = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["stop"]))
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def remove_spans(data: bytes, spans: Iterable[Span]) -> bytes:
    """Return ``data`` without the given spans, which must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
