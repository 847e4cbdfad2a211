"""Encode texts with the `tokenizers` library, caching the token ids of each distinct word.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across the resulting boundaries. Splitting
a text at guaranteed boundaries and encoding each piece separately therefore gives the same ids as encoding the whole
text. The cache hit rate for pieces is over 90%. Other tokenizer types receive unsplit texts.
"""

import codecs
import json
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logsmelt.llm.batches import from_utf8_buffers, to_utf8_buffers

# Cache size limit. Above it, the newer half is evicted, since the older half holds the most frequent pieces.
MEMORY_BYTES = 48 << 20

_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Latin, Greek and Cyrillic letters, which are classified consistently across Unicode versions.
_ONE_WORD = r"\A ?[^\PL\x{0530}-\x{10FFFF}]+\z"
# A byte-level model maps printable bytes to themselves and the rest, in order, to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class TextEncoder:
    """A caching tokenizer built from a JSON string. It does not add special tokens, truncate or pad.

    With `specials_as_text`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._model = self._tokenizer.model
        config = json.loads(tokenizer_json)
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens") or []
        ]
        is_plain_byte_level = (
            _PLAIN_BYTE_LEVEL.items() <= (config.get("pre_tokenizer") or {}).items()
        )
        self._can_cut = (
            is_plain_byte_level
            and not config.get("normalizer")
            and not config["model"].get("dropout")
        )
        has_added_words = any(
            f"{token}a".lstrip().isalpha() for token in self._added_tokens
        )
        self._words_are_plain = self._can_cut and not has_added_words
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. `texts` must not contain nulls."""
        data, text_offsets = to_utf8_buffers(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        token_ids = self._look_up(from_utf8_buffers(data, split_offsets))
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_boundary[1:-1] = _find_safe_splits(data)
            # The lookahead for a trailing space must not use the first character of the next text.
            is_boundary[text_offsets - 1] = False
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        pieces = pieces.dictionary_encode()
        # Building the hash table on the small batch and probing with the large cache is far cheaper than the reverse.
        matches = pc.index_in(self._pieces, value_set=pieces.dictionary)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            pieces.dictionary.take(misses).cast(pa.large_string()), _ONE_WORD
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._words_are_plain
        for indices, tokenize in [
            (misses[is_word], self._word_ids),
            (misses[~is_word], self._text_ids),
        ]:
            cache_indices[indices] = len(self._pieces) + np.arange(len(indices))
            self._remember(pieces.dictionary.take(indices), tokenize)
        token_ids = self._ids.take(cache_indices).take(pieces.indices)
        while self._pieces.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return token_ids

    def _remember(
        self, pieces: pa.Array, tokenize: Callable[[bytes], list[int]]
    ) -> None:
        token_ids, offsets = array("I"), [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            token_ids.fromlist(tokenize(piece))
            offsets.append(len(token_ids))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets, np.asarray(token_ids))]
        )

    def _word_ids(self, piece: bytes) -> list[int]:
        """Encode a piece that needs no pre-tokenization by calling the model directly, which is three times as fast."""
        return [
            token.id
            for token in self._model.tokenize(
                codecs.charmap_decode(piece, "strict", _BYTE_TO_UNICODE)[0]
            )
        ]

    def _text_ids(self, piece: bytes) -> list[int]:
        return self._tokenizer.encode(piece.decode(), add_special_tokens=False).ids


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return, for each byte after the first, whether the byte-level regex splits before it regardless of wider context.

    Splits are guaranteed between an ASCII letter or digit and punctuation, before a space not followed by whitespace,
    before a line feed that follows a visible ASCII character, and after such a line feed if no whitespace follows.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    starts_non_whitespace = is_visible | (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
    ends_line = is_visible[:-1] & (data[1:] == 0x0A)
    splits = is_alphanumeric[:-1] & (is_visible & ~is_alphanumeric)[1:] | ends_line
    splits[1:] |= ends_line[:-1] & starts_non_whitespace[2:]
    splits[:-1] |= (data[1:-1] == 0x20) & starts_non_whitespace[2:]
    return splits
