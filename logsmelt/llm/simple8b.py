"""Simple-8b (Anh and Moffat, 2010): pack as many integers into each 64-bit word as their bit width allows.

The top 4 bits of a word select the layout of the other 60, with the first value in the lowest bits. Words are never
padded and never cross a block boundary, so any range of blocks can be decoded independently.
"""

import numpy as np

from logsmelt.llm.batches import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_DATA_BITS = 60


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of unsigned integers below 2**60, returning the packed words and each block's word offset."""
    if len(values) and int(values.max()) >> _DATA_BITS:
        raise ValueError(f"{values.max()} needs more than {_DATA_BITS} bits")
    starts, selectors = _choose_words(values, block_offsets)
    words = selectors.astype(np.uint64) << _DATA_BITS
    for selector, word_indices in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            packed |= (
                values[slot:][value_offsets].astype(np.uint64)
                << slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    return words, np.searchsorted(starts, block_offsets)


def unpack(words: np.ndarray, dtype: type = np.uint32) -> np.ndarray:
    """Decode the integers packed in `words`, vectorized over words that share a selector."""
    selectors = (words >> _DATA_BITS).astype(np.uint8)
    offsets = sizes_to_offsets(np.array(COUNTS)[selectors])
    values = np.zeros(offsets[-1], dtype)
    for selector, word_indices in _group_by_selector(selectors):
        value_offsets = offsets[word_indices]
        packed = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][value_offsets] = (
                packed >> slot * width & (1 << width) - 1
            ).astype(dtype)
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return the word indices for each selector present, skipping selectors that encode runs of zeros."""
    present = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in present
        if WIDTHS[selector]
    ]


def _choose_words(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector. Words are filled greedily, vectorized across blocks."""
    selectors = _find_densest_selectors(values)
    counts = np.array(COUNTS)
    selector_by_count = np.searchsorted(-counts, -np.arange(COUNTS[0] + 1)).astype(
        np.uint8
    )
    is_start = np.zeros(len(values), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while (has_remaining := positions < ends).any():
        positions = positions[has_remaining]
        ends = ends[has_remaining]
        selected = np.maximum(
            selectors[positions],
            selector_by_count[np.minimum(ends - positions, COUNTS[0])],
        )
        selectors[positions], is_start[positions] = selected, True
        positions = positions + counts[selected]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector that fits at each position. If one fits, so do all that hold fewer values."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    rolling_max = values
    for selector in reversed(range(len(COUNTS) - 1)):
        step = COUNTS[selector] - COUNTS[selector + 1]
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        fits = rolling_max < 1 << WIDTHS[selector]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
