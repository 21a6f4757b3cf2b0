"""Sort a shard's suffixes and compute their longest common prefixes (LCPs) in bounded memory.

Implements induced sorting (SA-IS; Nong, Zhang and Chan, 2009) with LCP induction (Fischer, 2011),
driven by external priority queues (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* (large) if it sorts after the next suffix in the text, otherwise *S-type*
(small). An S-type suffix preceded by an L-type one is *LMS* (leftmost S-type, "valley" in method
and attribute names). Once the LMS suffixes are sorted, an ascending scan induces each L-type suffix
from its successor, and a descending scan induces each S-type one. The LMS suffixes are sorted
recursively, on a reduced text of LMS substring names that is at most half as long.

Tuples of ``(slot, position, lcp)`` are held in disk-backed queues, prioritized by suffix array
slot. Scans process one page of slots at a time so they can be vectorized with NumPy. The suffix
array itself is never materialized, and the text and other large arrays are memory-mapped.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vitalstream.llm import spill
from vitalstream.llm.arrays import run_offsets

_LARGE, _SMALL = 0, 1

# Marks an LCP that can't be induced and must be computed by comparing the two suffixes.
_UNKNOWN = -1
_INFINITY = np.iinfo(np.int32).max - 1

# Suffix positions, and the LCP length of each suffix with the previous one.
Page = tuple[np.ndarray, np.ndarray]


class MemoryBudget(NamedTuple):
    """The in-memory byte limit for each array and queue, and the number of slots per page."""

    memory_bytes: int = 16 << 20
    page_size: int = 1 << 15


def iter_sorted_suffixes(
    text: np.ndarray, alphabet_size: int, budget: MemoryBudget = MemoryBudget()
) -> Iterator[Page]:
    """Iterate over all suffixes in descending order, one page at a time.

    Symbols in ``text`` must be less than ``alphabet_size``, and the text must end with a unique 0
    sentinel. A page follows each of its runs of equal symbols to the end, so runs should be short.
    """
    if len(text) == 1:
        return iter([(np.zeros(1, np.int64), np.zeros(1, np.int64))])
    return _RecursionLevel(text, alphabet_size, budget).sort()


class _RecursionLevel:
    """One SA-IS recursion level. A suffix's *bucket* is twice its first symbol, plus 1 if S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, budget: MemoryBudget):
        self._text = text
        self._length = len(text)
        self._budget = budget
        self._index_type = np.int32 if 2 * len(text) < _INFINITY else np.int64
        self._buckets = self._zeros(
            len(text), np.int16 if alphabet_size < 1 << 14 else None
        )
        self._bucket_sizes = self._zeros(2 * alphabet_size)
        self._classify()
        self._find_valleys()

    def sort(self) -> Iterator[Page]:
        names, n_distinct = self._name_stretches()
        if n_distinct == len(names):
            lms_pages = self._by_first_name(names)
        else:
            lms_pages = iter_sorted_suffixes(names, n_distinct, self._budget)
        yield from self._induce(map(self._as_seeds, lms_pages), with_prefixes=True)

    def _classify(self) -> None:
        last = self._length - 1
        self._buckets[last], self._bucket_sizes[_SMALL] = _SMALL, 1
        for block in reversed(self._blocks(last)):
            symbols = self._text[block]
            next_symbols = self._text[block.start + 1 : block.stop + 1]
            is_s_type = np.append(symbols < next_symbols, self._buckets[block.stop] & 1)
            # In a run of equal symbols, the next different symbol determines the suffix type.
            run_ends = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            buckets = (
                2 * symbols.astype(np.int64)
                + is_s_type[np.minimum.accumulate(run_ends[::-1])[::-1]]
            )
            self._buckets[block] = buckets
            np.add.at(self._bucket_sizes, buckets, self._index_type(1))

    def _find_valleys(self) -> None:
        """Collect the LMS positions, repeating the last, and map ``position // 2`` to LMS index."""
        lms_positions, self._valley_numbers = (
            self._zeros(self._length // 2 + 2) for _ in range(2)
        )
        count = 0
        for block in self._blocks(self._length):
            positions = np.arange(block.start, block.stop)
            block_lms = positions[self._are_valleys(positions)]
            lms_positions[count : count + len(block_lms)] = block_lms
            self._valley_numbers[block_lms >> 1] = np.arange(
                count, count + len(block_lms)
            )
            count += len(block_lms)
        lms_positions[count] = self._length - 1
        self._valleys = lms_positions[: count + 1]

    def _are_valleys(self, positions: np.ndarray) -> np.ndarray:
        # The predecessor of position 0 wraps around to the last suffix, which is S-type.
        return self._buckets.take(positions) & 1 > self._buckets.take(positions - 1) & 1

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its dense rank, and return the names and distinct count."""
        names = self._zeros(len(self._valleys) - 1)
        unsorted_lms = (self._valleys[block] for block in self._blocks(len(names)))
        seeds = ((positions, np.zeros_like(positions)) for positions in unsorted_lms)
        n_distinct, previous = 0, len(names) - 1
        for positions, _ in self._induce(seeds, with_prefixes=False):
            lms_indices = self._valley_numbers[
                positions[self._are_valleys(positions)] >> 1
            ]
            if not len(lms_indices):
                continue
            with_previous = np.append(previous, lms_indices)
            starts = self._valleys[with_previous]
            lengths = self._valleys[with_previous + 1] - starts + 1
            limits = np.where(
                (lengths[1:] == lengths[:-1]) & (lengths[1:] > 1), lengths[1:], 0
            )
            differs = self._compare(starts[1:], starts[:-1], limits) < lengths[1:]
            names[lms_indices] = n_distinct + np.cumsum(differs)
            n_distinct = n_distinct + int(differs.sum())
            previous = lms_indices[-1]
        np.subtract(n_distinct, names, out=names)
        return names, n_distinct

    def _by_first_name(self, names: np.ndarray) -> Iterator[Page]:
        """Handle the base case: all names are unique, so they directly give the suffix order."""
        descending = self._zeros(len(names))
        for block in self._blocks(len(names)):
            descending[len(names) - 1 - names[block]] = np.arange(
                block.start, block.stop
            )
        for block in self._blocks(len(names)):
            yield descending[block], np.zeros_like(descending[block])

    def _as_seeds(self, page: Page) -> Page:
        """Map suffixes of the reduced text to LMS positions, each with its LCP with the next."""
        lms_indices, reduced_lcps = page
        positions = self._valleys[lms_indices]
        left, right = (
            self._valleys[idx + reduced_lcps[1:]]
            for idx in (lms_indices[:-1], lms_indices[1:])
        )
        return positions, np.append(
            left - positions[:-1] + self._compare(left, right), _UNKNOWN
        )

    def _induce(self, seeds: Iterator[Page], with_prefixes: bool) -> Iterator[Page]:
        """Induce the order of all suffixes from LMS suffixes given in descending order."""
        last = self._length - 1
        ascending_queue = self._queue()
        free_slots = self._first_slots(_SMALL)
        for positions, lcps in seeds:
            placement = _assign_bucket_slots(self._buckets[positions], free_slots)
            placement.claim(free_slots)
            # A bucket's smallest LMS suffix will follow an L-type suffix, not the next LMS suffix.
            lcps = np.where(lcps > 0, lcps, _UNKNOWN)
            ascending_queue.push(
                last - placement.slots,
                positions[placement.order],
                lcps[placement.order],
            )

        descending_queue = self._queue()
        for slots, positions, lcps in self._scan(
            ascending_queue, _LARGE, with_prefixes
        ):
            buckets = self._buckets.take(positions)
            next_lcps = np.where(buckets[1:] == buckets[:-1], lcps[1:], _UNKNOWN)
            seed_idx = np.flatnonzero((buckets & 1 == _LARGE) | (positions == last))
            descending_queue.push(
                last - slots[seed_idx],
                positions[seed_idx],
                np.append(next_lcps, _UNKNOWN)[seed_idx],
            )
        for _, positions, lcps in self._scan(descending_queue, _SMALL, with_prefixes):
            yield positions, lcps

    def _scan(
        self, queue: spill.SpillingQueue, suffix_type: int, with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """Pop suffixes in order, pushing each one's text predecessor if it is of ``suffix_type``."""
        free_slots = self._first_slots(suffix_type)
        page_size = self._budget.page_size
        n_pages = self._length // page_size + 1
        lcp_inducer = _LcpInducer(
            self._zeros(len(free_slots)), self._zeros(len(free_slots)), n_pages
        )
        previous = self._length - 1
        for page, popped in queue.drain():
            stop = (page + 1) * page_size
            tuples = self._fill_page(popped, suffix_type, free_slots, stop)
            _, positions, lcps = tuples
            prev_buckets = self._buckets.take(positions - 1)
            sources = np.flatnonzero(
                (prev_buckets & 1 == suffix_type) & (positions > 0)
            )
            placement = _assign_bucket_slots(prev_buckets[sources], free_slots)
            placement.claim(free_slots)
            sources = sources[placement.order]
            induced_lcps = np.zeros_like(sources)
            if with_prefixes:
                unknown = np.flatnonzero(lcps == _UNKNOWN)
                neighbours = np.append(previous, positions)[unknown]
                lcps[unknown] = self._compare(positions[unknown], neighbours)
                induced_lcps = lcp_inducer.induce(page, lcps, sources, placement)
                previous = positions[-1]
            deferred = slice(None) if tuples is popped else placement.slots >= stop
            queue.push(
                placement.slots[deferred],
                positions[sources[deferred]] - 1,
                induced_lcps[deferred],
            )
            yield tuples

    def _fill_page(
        self, popped: np.ndarray, suffix_type: int, free_slots: np.ndarray, stop: int
    ) -> np.ndarray:
        """Add the suffixes induced into the current page, which the queue can't return in time.

        They form chains that run backwards through the text from the popped suffixes.
        """

        def find_sources(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            prev_buckets = self._buckets.take(positions - 1)
            indices = np.flatnonzero(
                (prev_buckets & 1 == suffix_type) & (positions > 0)
            )
            indices = indices[free_slots.take(prev_buckets.take(indices)) < stop]
            return indices, free_slots.take(prev_buckets.take(indices))

        roots, first_free = find_sources(popped[1])
        if not len(roots):
            return popped
        frontier = np.arange(len(roots))
        slots = [popped[0, roots]]
        positions = [popped[1, roots]]
        sources = [frontier]
        count = 0
        while len(frontier):
            sources.append(count + frontier)
            count += len(positions[-1])
            slots.append(first_free)
            positions.append(positions[-1][frontier] - 1)
            frontier, first_free = find_sources(positions[-1])

        slots = _break_ties(np.concatenate(slots), np.concatenate(sources))
        induced = np.stack(
            [slots, np.concatenate(positions), np.full(len(slots), _UNKNOWN)]
        )
        in_page = len(roots) + np.flatnonzero(slots[len(roots) :] < stop)
        tuples = np.concatenate([popped, induced.take(in_page, axis=1)], axis=1)
        return tuples.take(np.argsort(tuples[0], kind="stable"), axis=1)

    def _compare(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray | int = _INFINITY
    ) -> np.ndarray:
        """Return the LCP length of each suffix pair, capped at ``limits``, or 0 where ``a == b``."""
        limits = np.where(a == b, 0, limits)
        lcps, active, width = np.zeros(len(a), np.int64), np.flatnonzero(limits), 1
        while len(active):
            offsets = lcps[active] + np.arange(width)[:, None]
            left, right = (
                self._text.take(starts[active] + offsets, mode="clip")
                for starts in (a, b)
            )
            matched = np.where(left != right, np.arange(width)[:, None], width).min(
                axis=0
            )
            lcps[active] += matched
            active = active[(matched == width) & (lcps[active] < limits[active])]
            width = min(3 * width, 1 + 16 * self._budget.page_size // (len(active) + 1))
        return np.minimum(lcps, limits)

    def _first_slots(self, suffix_type: int) -> np.ndarray:
        """Return each bucket's starting slot in the scan that induces ``suffix_type`` suffixes."""
        direction = 1 if suffix_type == _LARGE else -1
        slots = self._zeros(len(self._bucket_sizes))
        np.cumsum(self._bucket_sizes[::direction][:-1], out=slots[::direction][1:])
        return slots

    def _queue(self) -> spill.SpillingQueue:
        memory_bytes, page_size = self._budget
        return spill.SpillingQueue(3, self._index_type, page_size, memory_bytes)

    def _zeros(self, length: int, dtype: type | None = None) -> np.ndarray:
        return spill.allocate_zeros(
            length, dtype or self._index_type, self._budget.memory_bytes
        )

    def _blocks(self, length: int) -> list[slice]:
        size = self._budget.page_size
        return [
            slice(start, min(start + size, length)) for start in range(0, length, size)
        ]


class _BucketPlacement(NamedTuple):
    """The sort ``order`` of suffixes by bucket, their ``slots``, and the bucket ``offsets``."""

    order: np.ndarray
    slots: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray

    def claim(self, free_slots: np.ndarray) -> None:
        free_slots[self.buckets] += np.diff(self.offsets)


def _assign_bucket_slots(
    buckets: np.ndarray, free_slots: np.ndarray
) -> _BucketPlacement:
    """Assign each suffix the next free slot in its bucket, preserving input order."""
    indices = np.arange(len(buckets))
    sorted_keys = np.sort(buckets.astype(np.int64) << 24 | indices)
    offsets = run_offsets(sorted_keys >> 24)
    distinct_buckets = sorted_keys[offsets[:-1]] >> 24
    slots = (
        np.repeat(free_slots[distinct_buckets] - offsets[:-1], np.diff(offsets))
        + indices
    )
    return _BucketPlacement(sorted_keys & 0xFFFFFF, slots, distinct_buckets, offsets)


def _break_ties(slots: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Resolve slot collisions by assigning tied suffixes consecutive slots in source order.

    Sources may also be tied, so each iteration looks twice as far along the chains (pointer
    doubling).
    """
    tied = np.arange(len(slots))
    min_slot = slots.min()
    while len(tied):
        keys = (slots[tied] - min_slot) << 32 | (slots[sources[tied]] - min_slot)
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        slot_runs = run_offsets(keys >> 32)
        key_runs = run_offsets(keys)
        slots[tied] += np.repeat(key_runs[:-1], np.diff(key_runs)) - np.repeat(
            slot_runs[:-1], np.diff(slot_runs)
        )
        tied = tied[np.repeat(np.diff(key_runs) > 1, np.diff(key_runs))]
        sources = sources[sources]
    return slots


class _LcpInducer:
    """Induces LCP values during a single scan.

    The LCP of two adjacent suffixes in a bucket is 1 (their shared first symbol) plus the LCP of
    their sources, which is the minimum LCP scanned between those sources. For each bucket, this
    tracks the page of its last source and 1 plus the minimum LCP from there to the end of the page.
    """

    def __init__(
        self, last_pages: np.ndarray, page_tail_minima: np.ndarray, n_pages: int
    ):
        self._last_pages = last_pages
        self._page_rests = page_tail_minima
        self._after_page = np.full(n_pages, _INFINITY)

    def induce(
        self,
        page: int,
        lcps: np.ndarray,
        sources: np.ndarray,
        placement: _BucketPlacement,
    ) -> np.ndarray:
        """Return the LCP of each placed suffix with the previous suffix in its bucket."""
        first_idx = placement.offsets[:-1]
        last_idx = placement.offsets[1:] - 1
        starts = np.roll(sources, 1) + 1
        starts[first_idx] = 0
        table = _build_sparse_table(np.append(lcps + 1, _INFINITY))
        induced_lcps = _query_range_minima(table, starts, sources + 1)
        prior_minima = self._after_page[self._last_pages[placement.buckets]]
        prior_minima = np.minimum(prior_minima, self._page_rests[placement.buckets])
        induced_lcps[first_idx] = np.minimum(induced_lcps[first_idx], prior_minima)

        ends = np.full(len(last_idx), len(lcps) + 1)
        self._page_rests[placement.buckets] = _query_range_minima(
            table, sources[last_idx] + 1, ends
        )
        self._last_pages[placement.buckets] = page
        np.minimum(self._after_page[:page], lcps.min() + 1, out=self._after_page[:page])
        return induced_lcps


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table where ``table[k, i]`` is ``min(values[i : i + 2**k])``."""
    table = np.empty((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for k in range(1, len(table)):
        step = 1 << (k - 1)
        np.minimum(table[k - 1, :-step], table[k - 1, step:], out=table[k, :-step])
    return table


def _query_range_minima(
    table: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    rows = np.frexp(stops - starts)[1].astype(np.int64) - 1
    row_starts = rows * table.shape[1]
    return np.minimum(
        table.take(row_starts + starts), table.take(row_starts + stops - (1 << rows))
    )
