"""Vectorised text helpers over flat arrays, for steps that process Arrow batches on executors.

A ragged array is stored as a flat array of values plus `offsets`: the start of each group, then the end of the last.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough that the arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
_ROW_BYTES = 256

# Group 1 captures one character of a script written without spaces. The other alternative matches anything that is not
# a letter, digit, mark or space.
_WORD_BREAKS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pN\pM ]+"


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `max_bytes` of `text` to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the zero-copy inverse of `to_utf8_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Words:
    """A batch of texts tokenised on ASCII whitespace.

    `values` holds the words as bytes, and `offsets` groups them by text. `starts` and `ends` are the word boundaries in
    `data`, the concatenated bytes of the texts, and `data_offsets` holds the text boundaries.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.data_offsets = to_utf8_buffers(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.data_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.data_offsets)
        self.counts = np.diff(self.offsets)
        self._in_word = in_word

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise after NFKC normalisation, case folding and punctuation removal.

        In scripts written without spaces, each character is a separate word.
        """
        normalized = [
            unicodedata.normalize("NFKC", text or "").casefold()
            for text in texts.to_pylist()
        ]
        return cls(
            pc.replace_substring_regex(
                pa.array(normalized, pa.large_string()), _WORD_BREAKS, r" \1 "
            )
        )

    @property
    def values(self) -> pa.Array:
        return from_utf8_buffers(
            self.data[self._in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        values = self.values.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
        )
