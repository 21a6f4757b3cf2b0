"""Brute-force reference implementations of the operators."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, groupby

from tokenizers import Tokenizer

from tests.llm.corpora import Doc
from vitalstream.llm.tables import TOKENIZER_FILE


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in groups)]


def nulls_last(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_benchmark_matches(
    texts: Iterable[str | None], items: Iterable[tuple], width: int = 13
) -> list:
    """Return the word count, matched word positions and matching benchmark item IDs per text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram] |= {item_id} - {None}
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append((len(words), hit_positions, item_ids))
    return results


def find_duplicate_byte_positions(
    docs: Sequence[Doc], width: int = 200
) -> list[set[int]]:
    doc_ngrams = [sliding_windows((text or "").encode(), width) for _, text in docs]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        _get_covered_positions(
            (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1), width
        )
        for ngrams in doc_ngrams
    ]


def find_duplicate_word_positions(
    docs: Sequence[Doc], width: int = 50
) -> list[set[int]]:
    doc_ngrams = [
        (nulls_last(doc_id), sliding_windows(tuple(split_on_whitespace(text)), width))
        for doc_id, text in docs
    ]
    min_rank_by_ngram = {
        ngram: rank
        for rank, ngrams in sorted(doc_ngrams, reverse=True)
        for ngram in ngrams
    }
    return [
        _get_covered_positions(
            (
                start
                for start, ngram in enumerate(ngrams)
                if min_rank_by_ngram[ngram] < rank
            ),
            width,
        )
        for rank, ngrams in doc_ngrams
    ]


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = tuple(split_on_whitespace(ascii_lower(text)))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def compute_component_ids(
    docs: Sequence[Doc], threshold_pct: int = 75, width: int = 5
) -> list[int | None]:
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    components = [{i} for i in range(len(docs))]
    for (a, b), intersection_size in overlaps.items():
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            100 * intersection_size >= threshold_pct * union_size
            and components[a] is not components[b]
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        min((docs[i][0] for i in members), key=nulls_last) for members in components
    ]


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_round_trip(
    docs: Iterable[Doc], tokenizer_file: str = TOKENIZER_FILE
) -> Iterator[tuple]:
    """Yield each document with its token IDs and decoded text from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text in docs:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, text, token_ids, tokenizer.decode(
            token_ids, skip_special_tokens=False
        )


def _get_covered_positions(starts: Iterable[int], width: int) -> set[int]:
    return {
        pos
        for start, stop in positions_to_spans(starts)
        for pos in range(start, stop + width - 1)
    }
