"""A global ordering of a corpus's n-grams in which frequent n-grams sort last.

Minimisers and prefix filters are correct under any ordering shared by all tasks. This one makes
them select rare n-grams, so a line or passage repeated across the corpus doesn't become a hot key.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.arrays import split_batches
from vitalstream.session import register_pickle_by_value

# N-grams are counted in buckets indexed by the top bits of their hash. The table takes 2 MB.
BUCKET_BITS = 18
_BUCKET_SHIFT = 64 - BUCKET_BITS

# Keys at or above this value belong to the more frequent half of the buckets.
FIRST_COMMON_KEY = 1 << 63

# Sized so that a batch of text and its derived arrays fit in a core's cache.
BATCH_BYTES = 1 << 18


class RarityOrder:
    """Orders n-grams by frequency, counting the hashes ``hash_fn`` extracts from ``text``."""

    def __init__(self, texts_df: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]):
        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for batch in split_batches(batches, BATCH_BYTES):
                np.add.at(counts, _bucket_indices(hash_fn(batch["text"])), 1)
            buckets = np.flatnonzero(counts)
            yield pa.record_batch({"cell": buckets, "grams": counts[buckets]})

        register_pickle_by_value()
        partial_counts_df = texts_df.select("text").mapInArrow(
            count_ngrams, "cell BIGINT, grams BIGINT"
        )
        totals = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("grams").alias("grams"))
            .toArrow()
        )
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        counts[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
        bucket_ranks = np.argsort(np.argsort(counts, kind="stable"))
        xor_masks = (bucket_ranks ^ np.arange(len(bucket_ranks))).astype(
            np.uint64
        ) << _BUCKET_SHIFT
        self._moves = texts_df.sparkSession.sparkContext.broadcast(xor_masks)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each hash's bucket bits with the bucket's rank. Distinct hashes stay distinct."""
        return hashes ^ self._moves.value.take(_bucket_indices(hashes))


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _BUCKET_SHIFT).view(np.int64)
