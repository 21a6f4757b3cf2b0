"""Convert documents to sets of word shingles, sorted rarest first."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor

from vitalstream.llm import arrays
from vitalstream.llm.rarity import BATCH_BYTES, RarityOrder

# Prefixes are extended so that matching sets share one prefix shingle per this many shingles.
SHINGLES_PER_WITNESS = 8

# Size limit of the per-task cache of seen sets. Duplicates of a cached set emit only the digest.
MAX_CACHED_SETS = 200_000


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity in percent, with derived bounds in integer arithmetic."""

    percent: int

    def __post_init__(self):
        # Above 50%, two distinct sets that match share at least two shingles.
        if not 50 < self.percent <= 100:
            raise ValueError("The similarity must be above 50 and at most 100 percent")

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def min_overlap(self, size: Column) -> Column:
        return floor((self.percent * size + 99) / 100)

    def screen(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's prefix length and the maximum number of shingles unique to its prefix.

        The prefix length is the number of shingles a matching set may lack, plus k required
        matches. The first k common shingles of two matching sets, using the smaller set's k, are
        therefore in both prefixes. The smaller set is at least as large as the minimum overlap.
        """
        min_overlaps = (self.percent * sizes + 99) // 100
        required_matches, min_matches = (
            1 + size // SHINGLES_PER_WITNESS for size in (sizes, min_overlaps)
        )
        lengths = np.minimum(sizes, sizes - min_overlaps + required_matches)
        return lengths, lengths - min_matches


class Shingling:
    """Builds rarity-ordered word shingles for a corpus with document keys and binary ``text``."""

    def __init__(self, corpus_df: DataFrame, width: int):
        if width < 1:
            raise ValueError("A shingle needs at least one word")
        self._words = width
        self._order = RarityOrder(
            corpus_df, lambda texts: _shingle_hashes(texts, width)[0]
        )

    def prefixes(self, texts_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
        """Return each text's set ``size``, ``prefix`` and ``max_private``.

        See ``JaccardThreshold.screen`` for how the bounds are derived.
        """

        def extract_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, BATCH_BYTES):
                shingles, offsets = self._sorted_sets(batch["text"])
                lengths, max_private = threshold.screen(np.diff(offsets))
                prefixes = shingles[arrays.concat_ranges(offsets[:-1], lengths)]
                columns = {
                    "size": np.diff(offsets),
                    "max_private": max_private,
                    "prefix": arrays.to_list_array(
                        prefixes, arrays.lengths_to_offsets(lengths)
                    ),
                }
                yield pa.record_batch(
                    {"rank": batch["rank"], "tag": batch["tag"], **columns}
                )

        schema = "rank BIGINT, tag BIGINT, size BIGINT, max_private BIGINT, prefix ARRAY<BIGINT>"
        return texts_df.mapInArrow(extract_prefixes, schema)

    def sets(self, texts_df: DataFrame) -> DataFrame:
        """Return each text's set ``digest``, with ``shingles`` on at least one row per digest."""

        def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[bytes] = set()
            for batch in arrays.split_batches(batches, BATCH_BYTES):
                shingles, offsets = self._sorted_sets(batch["text"])
                digests, sets = [], []
                for shingle_set in np.split(shingles, offsets[1:-1]):
                    digests.append(hashlib.sha256(shingle_set).digest()[:16])
                    sets.append(None if digests[-1] in seen else shingle_set)
                    seen.add(digests[-1])
                if len(seen) > MAX_CACHED_SETS:
                    seen.clear()
                columns = {
                    "digest": digests,
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
                yield pa.record_batch(
                    {"rank": batch["rank"], "tag": batch["tag"], **columns}
                )

        schema = "rank BIGINT, tag BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
        return texts_df.mapInArrow(build_sets, schema)

    def _sorted_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = _shingle_hashes(texts, self._words)
        keys = self._order.keys(hashes)
        for text_keys in np.split(keys, offsets[1:-1]):
            text_keys.sort()
        is_first = np.ones(len(keys) + 1, bool)
        is_first[1:-1] = keys[1:] != keys[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return keys[distinct_indices].view(np.int64), np.searchsorted(
            distinct_indices, offsets
        )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and each text's offset into them."""
    data, offsets = arrays.to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    words = arrays.split_words(data, offsets)
    word_counts = np.diff(words.offsets)
    # Zero-pad short texts to the length of one shingle.
    padded_offsets = arrays.lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = arrays.hash_words(
        data, words
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = arrays.hash_ngrams(padded, width)[
        arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    return hashes, arrays.lengths_to_offsets(shingle_counts)
