"""Byte-pair encoding (BPE) and decoding of a corpus with a pretrained vocabulary.

Merges are vectorized across words. Each task processes its partition several megabytes of text at a
time, concatenating the distinct words and indexing every adjacent symbol pair by merge rank. Merges
are applied in ascending rank order, each to all its occurrences at once, and newly formed pairs are
added to the index. No shuffle is required.

The ``tokenizers`` library is used for normalization and pre-tokenization, as configured in the
tokenizer file, but not for merging. A plain run of Latin letters is a single word and bypasses it.
"""

import heapq
import json
import re
import string
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from vitalstream.llm import arrays
from vitalstream.llm.columns import PassthroughColumns, text_bytes
from vitalstream.session import register_pickle_by_value

# Approximate bytes of text per pair index, which bounds task memory.
INDEX_BYTES = 4 << 20

# Cap the tokenizer file size because the vocabulary is broadcast.
MAX_FILE_BYTES = 64 << 20

# Number of rows per token lookup when decoding.
_DECODE_BATCH_ROWS = 256

_NONE = -1

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Byte-to-Unicode alphabet: visible bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_ALPHABET = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]
_TO_LATIN_1 = {ord(symbol): byte for byte, symbol in enumerate(_ALPHABET)}

# This byte never occurs in valid UTF-8, so it is a safe prefix for marking special tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Matches UTF-8 encoded ASCII letters and lowercase Latin-1 letters, with an optional leading space.
_PLAIN_CHUNK_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x9F-\xB6\xB8-\xBF])+$"

# Sample used to check that chunked and whole-text pre-tokenization produce the same words.
_PROBE_TEXT = f"It's one, {string.ascii_letters} ßàçéñöøÿ.\n\nTwo.,  3.5 \t(é) "


class Vocabulary(NamedTuple):
    """A byte-level BPE model. Merge pairs are sorted by their packed key, ``left << 32 | right``."""

    tokens: list[str]
    special_ids: dict[str, int]
    symbol_ids: np.ndarray
    last_symbol_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    text_rules: str

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from the driver's local filesystem."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES:,} bytes")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model.get("type", "BPE") != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        token_to_id = model["vocab"]
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | special_ids).items()
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        word_suffix = model.get("end_of_word_suffix") or ""
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        vocabulary = cls(
            tokens=[
                id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
            ],
            special_ids=special_ids,
            symbol_ids=np.array(
                [token_to_id[symbol] for symbol in _ALPHABET], np.int32
            ),
            last_symbol_ids=np.array(
                [token_to_id[symbol + word_suffix] for symbol in _ALPHABET], np.int32
            ),
            pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(pairs), _NONE).astype(np.int32),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            text_rules=json.dumps(config | empty_model_config),
        )
        if not _PreTokenizer(vocabulary).splits_alike(
            " ".join([_PROBE_TEXT, *special_ids]).encode()
        ):
            raise ValueError(
                f"The words of {path} don't end at white space and punctuation"
            )
        return vocabulary


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without padding, truncation or inserted tokens.

    Special tokens in the text map to their IDs. Null and empty texts produce no tokens. IDs depend
    only on the text, so duplicate rows get identical IDs. Empty input returns an empty DataFrame.
    """
    register_pickle_by_value()
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("ARRAY<INT>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(
            batches, Vocabulary(*vocab_broadcast.value), index_bytes
        )

    passthrough = PassthroughColumns(docs_df, "text")
    encoded_df = passthrough.rows.withColumn("token_ids", encode_udf(text_bytes()))
    return passthrough.restore(encoded_df, "token_ids")


def decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    If the tokenizer file defines no decoder, tokens are joined with spaces. Null and unknown IDs
    are skipped, and a null or empty list decodes to an empty string.
    """
    register_pickle_by_value()
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.text_rules)
    )

    @arrow_udf("STRING")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            texts for _, texts in _decode_batches(batches, *vocab_broadcast.value)
        )

    passthrough = PassthroughColumns(docs_df, "token_ids")
    return passthrough.restore(
        passthrough.rows.withColumn("decoded", decode_udf("token_ids")), "decoded"
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, equivalent to ``encode`` then ``decode``.

    This uses one Python worker per task instead of two and avoids serializing IDs back to Python.
    """
    register_pickle_by_value()
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("token_ids ARRAY<INT>, decoded STRING")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Vocabulary(*vocab_broadcast.value)
        id_batches = _encode_batches(batches, model, index_bytes)
        for columns in _decode_batches(id_batches, model.tokens, model.text_rules):
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    passthrough = PassthroughColumns(docs_df, "text")
    result_df = passthrough.rows.withColumn(
        "coded", round_trip_udf(text_bytes())
    ).select("*", "coded.*")
    return passthrough.restore(result_df, "token_ids", "decoded")


class PairIndex:
    """Stores words as linked lists of symbols, with an index from merge rank to pair positions.

    Uses lazy deletion: stale positions stay in the index and are skipped when their rank is popped.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ):
        self._symbols = symbols
        self._offsets = offsets
        self._vocabulary = vocabulary
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _NONE
        self._rank_at = np.full(len(symbols), _NONE, np.int32)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(positions), 1 << 18):
            self._index(positions[start : start + (1 << 18)])

    def merge_all(self) -> pa.Array:
        """Apply all merges and return the token IDs of each word."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            candidates = np.concatenate(self._occurrences.pop(rank))
            valid_positions = candidates[self._rank_at.take(candidates) == rank]
            if len(valid_positions):
                self._merge(np.sort(valid_positions), self._vocabulary.merged_ids[rank])
        token_positions = np.flatnonzero(self._symbols != _NONE)
        return arrays.to_list_array(
            self._symbols[token_positions],
            np.searchsorted(token_positions, self._offsets),
        )

    def _merge(self, left: np.ndarray, merged_id: int) -> None:
        overlaps = self._next.take(left[:-1]) == left[1:]
        if overlaps.any():
            # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
            indices = np.arange(len(left))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            left = left[(indices - run_starts) % 2 == 0]
        right = self._next.take(left)
        successors = self._next.take(right)
        self._symbols[left], self._symbols[right] = merged_id, _NONE
        self._rank_at[left] = self._rank_at[right] = _NONE
        self._next[left] = successors
        self._previous[successors[successors != _NONE]] = left[successors != _NONE]
        predecessors = self._previous.take(left)
        predecessors[1:][predecessors[1:] == left[:-1]] = _NONE
        self._index(np.concatenate([predecessors[predecessors != _NONE], left]))

    def _index(self, positions: np.ndarray) -> None:
        """Look up the pairs currently starting at ``positions`` and index them by merge rank."""
        positions = positions[self._next.take(positions) != _NONE]
        next_symbols = self._symbols.take(self._next.take(positions))
        pairs = self._symbols.take(positions).astype(np.int64) << 32 | next_symbols
        pair_indices = self._vocabulary.pairs.searchsorted(pairs)
        pair_indices[self._vocabulary.pairs.take(pair_indices) != pairs] = _NONE
        ranks = self._rank_at[positions] = self._vocabulary.pair_ranks.take(
            pair_indices
        )

        sorted_entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NONE]
        )
        ranks = sorted_entries >> 32
        positions = sorted_entries.astype(np.int32)
        boundaries = arrays.run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[boundaries[:-1]].tolist(), boundaries, boundaries[1:]
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._occurrences[rank].append(positions[start:stop])


class _PreTokenizer:
    """Normalizes text and splits it into words, returned as bytes."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.text_rules)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def split(self, chunks: pa.Array) -> pa.Array:
        """Split each chunk into a list of words."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_chunks = chunks.filter(is_plain).cast(pa.large_string())
        probe_word = self._words(b" A")[-1]
        plain_chunks = (
            plain_chunks if b"A" in probe_word else pc.ascii_lower(plain_chunks)
        )
        plain_chunks = (
            plain_chunks if b" " in probe_word else pc.ascii_ltrim(plain_chunks, " ")
        )
        plain_words = arrays.to_list_array(
            plain_chunks.cast(pa.large_binary()), np.arange(len(plain_chunks) + 1)
        )
        fallback_words = pa.array(
            map(self._words, chunks.filter(~is_plain).to_pylist()), plain_words.type
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_chunks) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_words, fallback_words]).take(indices)

    def splits_alike(self, text: bytes) -> bool:
        data, offsets = arrays.to_byte_buffer(pa.array([text]))
        chunks = arrays.from_byte_buffer(data, _find_chunk_boundaries(data, offsets))
        return self.split(chunks).values.to_pylist() == self._words(text)

    def _words(self, text: bytes) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special.split(text.decode(errors="replace"))):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                pre_tokens = self._pre_tokenize(self._normalize(part))
                words += [
                    word.translate(_TO_LATIN_1).encode("latin-1")
                    for word, _ in pre_tokens
                ]
        return words


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, index_bytes: int
) -> Iterator[pa.Array]:
    pre_tokenizer = _PreTokenizer(vocabulary)
    for texts in batches:
        for row_slice in arrays.slice_by_bytes(texts, index_bytes):
            yield _encode_texts(texts[row_slice], vocabulary, pre_tokenizer)
    # Python workers are reused, so Arrow's pool would otherwise retain freed memory across jobs.
    pa.default_memory_pool().release_unused()


def _decode_batches(
    batches: Iterator[pa.Array], tokens: list[str], tokenizer_json: str
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield small batches of token ID lists together with their decoded texts."""
    id_to_token = pa.array(tokens)
    decoder = Tokenizer.from_str(tokenizer_json).decoder
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            id_lists = batch[start : start + _DECODE_BATCH_ROWS]
            token_lists = _ids_to_tokens(id_lists, id_to_token)
            if decoder is None:
                yield id_lists, pc.binary_join(token_lists, " ")
            else:
                yield id_lists, pa.array(
                    map(decoder.decode, token_lists.to_pylist()), pa.string()
                )


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, pre_tokenizer: _PreTokenizer
) -> pa.Array:
    """Encode texts by splitting them into chunks and then words, deduplicating at both levels."""
    data, offsets = arrays.to_byte_buffer(texts)
    boundaries = _find_chunk_boundaries(data, offsets)
    chunks = arrays.from_byte_buffer(data, boundaries).dictionary_encode()
    chunk_words = pre_tokenizer.split(chunks.dictionary)
    words = chunk_words.values.dictionary_encode()
    word_token_ids = PairIndex(
        *_get_initial_symbols(words.dictionary, vocabulary), vocabulary
    ).merge_all()
    chunk_token_ids = _concat_id_lists(
        word_token_ids, words.indices, chunk_words.offsets.to_numpy()
    )
    return _concat_id_lists(
        chunk_token_ids, chunks.indices, np.searchsorted(boundaries, offsets)
    )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, unambiguous starts of whitespace, and commas or periods after a letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_comma_or_period = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & arrays.is_space(data[1:])
        | is_letter[:-1] & is_comma_or_period[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _get_initial_symbols(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unmerged symbol IDs and word offsets. Each special token is a single symbol."""
    marked_tokens = pa.array(
        [_SPECIAL_TOKEN_MARKER + token.encode() for token in vocabulary.special_ids],
        words.type,
    )
    ids = pa.array(list(vocabulary.special_ids.values()), pa.int32())
    special_ids = ids.take(pc.index_in(words, marked_tokens))
    data, offsets = arrays.to_byte_buffer(
        pc.if_else(special_ids.is_valid(), _SPECIAL_TOKEN_MARKER, words)
    )
    symbols = vocabulary.symbol_ids[data]
    last_positions = offsets[1:] - 1
    symbols[last_positions] = special_ids.fill_null(
        pa.array(vocabulary.last_symbol_ids[data[last_positions]])
    )
    return symbols, offsets


def _concat_id_lists(
    id_lists: pa.Array, indices: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Gather ID lists by ``indices`` and concatenate them within each range of ``offsets``."""
    gathered = id_lists.take(indices)
    return arrays.to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _ids_to_tokens(id_lists: pa.Array, id_to_token: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NONE).to_numpy()
    tokens = id_to_token.take(pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_token))))
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    if tokens.null_count:
        offsets = arrays.lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
    return arrays.to_list_array(tokens.drop_null(), offsets)
