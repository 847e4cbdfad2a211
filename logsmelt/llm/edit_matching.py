"""Approximate matching of benchmark items in texts, allowing a few word insertions, deletions or substitutions.

An item that allows k edits is split into k + 1 segments. Each edit affects at most one segment, so any passage within
k edits contains at least one segment unchanged (Wu and Manber, CACM 1992). Segments are looked up by exact match at
every text position, and only the window around a hit is verified, using Myers' bit-parallel edit distance (JACM 1999).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsmelt.llm.batches import (
    Words,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A lookup table keyed on this many bits of the segment hash rejects almost all positions before the binary search.
_PREFILTER_BITS = 22
_HITS_AT_ONCE = 1 << 20


class SegmentIndex:
    """Index of benchmark item segments. Words are dictionary-encoded; out-of-vocabulary words map to -1."""

    def __init__(self, items: pa.Array, edit_percent: int, min_words: int):
        words = Words.folded(items)
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._offsets = words.offsets
        self._lengths = words.counts
        self._budgets = self._lengths * edit_percent // 100

        n_segments = np.where(self._lengths >= max(min_words, 1), self._budgets + 1, 0)
        item = offsets_to_group_ids(sizes_to_offsets(n_segments))
        segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
        start, end = (
            (segment_idx + step) * self._lengths[item] // n_segments[item]
            for step in (0, 1)
        )
        self._sizes = np.unique(end - start).tolist()
        hashes = np.zeros(len(item), np.uint64)
        for size, window_hashes in _hash_windows(self._words, self._sizes):
            hashes[end - start == size] = window_hashes[
                (self._offsets[item] + start)[end - start == size]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item[order]
        self._firsts = start[order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str]]:
        """Yield (row, item, edit distance, normalized passage) for each item's earliest best match in each text."""
        words = Words.folded(texts)
        values = words.values
        word_ids = (
            pc.index_in(values, value_set=self._vocabulary).fill_null(-1).to_numpy()
        )
        hits = self._hits(word_ids)
        hit_offsets = np.searchsorted(hits[0], words.offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)).tolist():
            start, best_matches = words.offsets[row], {}
            text = word_ids[start : words.offsets[row + 1]]
            row_hits = hits[:, hit_offsets[row] : hit_offsets[row + 1]]
            # Verify in chunks: items from the same template share segments, so hits per position are unbounded.
            for positions, first_segments, counts in np.hsplit(
                row_hits, find_run_starts(np.cumsum(row_hits[2]) // _HITS_AT_ONCE)[1:]
            ):
                for item, *candidate in self._verify(
                    text,
                    concat_ranges(first_segments, counts),
                    np.repeat(positions - start, counts),
                ):
                    best_matches[item] = min(
                        candidate, best_matches.get(item, candidate)
                    )
            for item, (distance, end) in best_matches.items():
                reversed_window = text[
                    max(end - self._lengths[item] - distance, 0) : end
                ][::-1]
                _, length = find_best_match_end(
                    self._pattern(item)[::-1], reversed_window.tolist()
                )
                yield row, item, distance, b" ".join(
                    values[start + end - length : start + end].to_pylist()
                ).decode()

    def _hits(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the sorted start positions of segment hits, each with its first segment index and segment count."""
        hit_arrays = [np.zeros((3, 0), np.int64)]
        for _, hashes in _hash_windows(word_ids, self._sizes):
            positions = np.flatnonzero(
                self._sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            start, end = (
                np.searchsorted(self._hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            hit_arrays.append(np.stack([positions, start, end - start])[:, end > start])
        hits = np.hstack(hit_arrays)
        return hits[:, np.argsort(hits[0])]

    def _verify(
        self, text: np.ndarray, segments: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item, distance, end) for verified matches around hits, merging each item's overlapping windows."""
        items = self._items[segments]
        aligned_starts = positions - self._firsts[segments]
        order = np.lexsort([aligned_starts, items])
        items = items[order]
        aligned_starts = aligned_starts[order]
        starts = np.maximum(aligned_starts - self._budgets[items], 0)
        ends = aligned_starts + self._lengths[items] + self._budgets[items]
        region_starts = find_run_starts(
            items, np.cumsum(np.append(False, starts[1:] > ends[:-1]))
        )
        for first, stop in pairwise([*region_starts, len(items)]):
            item = int(items[first])
            distance, end = find_best_match_end(
                self._pattern(item), text[starts[first] : ends[stop - 1]].tolist()
            )
            if distance <= self._budgets[item]:
                yield item, distance, starts[first] + end

    def _pattern(self, item: int) -> list[int]:
        return self._words[self._offsets[item] : self._offsets[item + 1]].tolist()


def find_best_match_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the end of the first such match.

    Each column of the distance matrix is encoded as two bit vectors, marking rows with a vertical delta of +1 and -1.
    """
    symbol_masks: dict[object, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (match_mask & v_pos) + v_pos ^ v_pos | match_mask | v_neg
        ) & full_mask
        h_pos = v_neg | (diag_zero | v_pos) ^ full_mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1
        if distance < best[0]:
            best = distance, end
    return best


def _hash_windows(
    word_ids: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the hashes of all sliding word windows of each size. A hash collision only costs an extra verification."""
    terms = (word_ids + 2).astype(np.uint64)
    hashes = np.zeros(len(terms), np.uint64)
    for size in range(1, min(max(sizes, default=0), len(terms)) + 1):
        hashes = (
            hashes[: len(terms) - size + 1] + terms[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in sizes:
            yield size, hashes
