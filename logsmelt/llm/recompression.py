"""Recompression (Jeż, JACM 2016): parse word sequences so that identical passages share their interior symbols.

Each phase replaces every run of a repeated symbol with a new symbol, then partitions the alphabet into left and right
sets and replaces every left-right pair. A new symbol's name is a hash of what it replaces, and one bit of that hash
determines its set. Both are therefore consistent across the corpus, and no phase has to shuffle a dictionary.

Near the boundaries of a passage, the parse depends on the surrounding words. Each symbol therefore tracks its
*context*: the range of words inspected to produce it. Any occurrence of those words yields the same symbol with the
same context. The symbols whose context fits inside a window are thus identical in every copy of that window, and so is
the highest-ranked one, the window's *anchor*. A word is a symbol whose context is itself, so every window has an anchor.
"""

from typing import NamedTuple

import numpy as np

from logsmelt.llm.batches import find_run_starts, mix64

# Each phase grows the average symbol by a third, so this yields symbols of about seven words.
PHASES = 7
# Symbols of at least this many words rarely repeat by chance. Among them, the shortest context fits the most windows.
TELLING_WORDS = 8

_LENGTH_SHIFT = 58
_REACH_SHIFT = 52
_MAX_REACH = 63


class Symbols(NamedTuple):
    """One level of the parse. Each symbol covers words `start` to `end`, and its context spans `low` to `high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def compute_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each word. Only valid for windows fully inside `word_hashes`.

    An anchor depends only on its window, so `word_hashes` may concatenate multiple texts without separators.
    """
    padded = np.pad(word_hashes, 1)
    positions = np.arange(len(padded), dtype=np.int32)
    level = Symbols(padded, positions, positions + 1, positions, positions + 1)
    candidates = [level]
    for phase in range(PHASES):
        level, runs = _compress_runs(level, padded)
        level, pairs = _compress_pairs(level, phase)
        candidates += [runs, pairs]
    return _select_window_anchors(candidates, len(padded), window)[1:-1]


def _compress_runs(level: Symbols, word_hashes: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge runs of a repeated symbol and return the next level and its new symbols.

    The adjacent word is usually enough to detect the end of a run; otherwise the context includes the adjacent symbol's.
    """
    first_words = word_hashes[level.start]
    last_words = word_hashes[level.end - 1]
    low = np.minimum(level.low, level.start - 1)
    high = np.maximum(level.high, level.end + 1)
    matches = np.flatnonzero(last_words[1:] == last_words[:-1])
    low[matches + 1] = np.minimum(low[matches + 1], level.low[matches])
    matches = np.flatnonzero(first_words[1:] == first_words[:-1])
    high[matches] = np.maximum(high[matches], level.high[matches + 1])

    run_starts = find_run_starts(level.name)
    run_lengths = np.diff(run_starts, append=len(level.name))
    merged = Symbols(level.name, level.start, level.end, low, high).at(run_starts)
    repeat_indices = np.flatnonzero(level.name[1:] == level.name[:-1]) + 1
    run_ids = repeat_indices - 1 - np.arange(len(repeat_indices))
    np.maximum.at(merged.end, run_ids, level.end[repeat_indices])
    np.minimum.at(merged.low, run_ids, low[repeat_indices])
    np.maximum.at(merged.high, run_ids, high[repeat_indices])
    runs = np.flatnonzero(run_lengths > 1)
    merged.name[runs] = _hash_pair(
        merged.name[runs], run_lengths[runs].astype(np.uint64)
    )
    return merged, merged.at(runs)


def _compress_pairs(level: Symbols, phase: int) -> tuple[Symbols, Symbols]:
    """Merge left-right pairs and return the next level and its new symbols.

    A left symbol depends on its right neighbour, and a right symbol on its left neighbour.
    """
    is_left = (level.name >> phase & 1).astype(bool)
    neighbours = np.clip(np.arange(len(is_left)) + 2 * is_left - 1, 0, len(is_left) - 1)
    low = np.minimum(level.low, level.low[neighbours])
    high = np.maximum(level.high, level.high[neighbours])
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])

    merged = Symbols(level.name, level.start, level.end, low, high).at(
        np.flatnonzero(~is_pair_end)
    )
    pair_ends = np.flatnonzero(is_pair_end)
    pairs = pair_ends - 1 - np.arange(len(pair_ends))
    merged.name[pairs] = _hash_pair(merged.name[pairs], level.name[pair_ends])
    merged.end[pairs] = level.end[pair_ends]
    return merged, merged.at(pairs)


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(mix64(first) + second)


def _select_window_anchors(
    candidates: list[Symbols], n_words: int, window: int
) -> np.ndarray:
    """Select the highest-ranked symbol for each window, using a sparse table of range-maximum updates.

    Each symbol updates the range of windows that contain its context, expressed as two ranges of power-of-two length.
    """
    max_ranks = np.zeros((window.bit_length(), n_words), np.int64)
    for symbols in candidates:
        symbols = symbols.at(
            np.flatnonzero((symbols.high - symbols.low <= window) & (symbols.low >= 0))
        )
        length = np.minimum(symbols.end - symbols.start, TELLING_WORDS).astype(np.int64)
        slack = np.maximum(_MAX_REACH - (symbols.high - symbols.low), 0).astype(
            np.int64
        )
        rank = (
            length << _LENGTH_SHIFT
            | slack << _REACH_SHIFT
            | (symbols.name >> 64 - _REACH_SHIFT).view(np.int64)
        )
        start = np.maximum(symbols.high - window, 0)
        stop = symbols.low + 1
        power = np.frexp(stop - start)[1].astype(np.int64) - 1
        np.maximum.at(max_ranks.ravel(), power * n_words + start, rank)
        np.maximum.at(max_ranks.ravel(), power * n_words + stop - (1 << power), rank)
    for power in reversed(range(len(max_ranks) - 1)):
        half = 1 << power
        np.maximum(max_ranks[power], max_ranks[power + 1], out=max_ranks[power])
        np.maximum(
            max_ranks[power, half:],
            max_ranks[power + 1, :-half],
            out=max_ranks[power, half:],
        )
    return max_ranks[0]
