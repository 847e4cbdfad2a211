"""Binary format for token ids. A file is a sequence of independently decodable segments.

Simple-8b compresses small integers best, so each segment encodes ids as ranks in a dictionary (`palette`) of its most
frequent ids. One rank is reserved as the *escape* code, meaning that the raw id is the next value in a second stream.
This keeps rare ids from increasing the bit width of words shared with frequent ones. Both streams are split into
blocks, with offset tables for random access.

All integers are little-endian. `_PREFIX` and `_HEADER` are followed by the sections of `Segment`, in field order.
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from logsmelt.llm import simple8b

IDS_PER_BLOCK = 1024
# Including the escape code, the ranks fit exactly in 12 bits.
MAX_DICTIONARY_IDS = 4095

_MAGIC = b"S8BIDS01"
# Prefix: magic bytes and CRC-32 of the rest of the segment. Header: escape code and entry count of each section.
_PREFIX, _HEADER = "<8sQ", "<8Q"
_SECTION_TYPES = ("<i8", "<u8", "<u8", "<u4", "<u4", "<u4", "<u4")


class Segment(NamedTuple):
    """Encoded token ids of consecutive documents. Documents with a null `doc_id` come last, with a length but no id."""

    escape: int
    doc_ids: np.ndarray
    rank_words: np.ndarray
    escape_words: np.ndarray
    rank_offsets: np.ndarray
    escape_offsets: np.ndarray
    doc_lengths: np.ndarray
    palette: np.ndarray

    @classmethod
    def encode(
        cls, ids: np.ndarray, doc_ids: np.ndarray, doc_lengths: np.ndarray
    ) -> "Segment":
        counts = np.bincount(ids)
        frequent_ids = np.argsort(-counts, kind="stable")[
            : min(MAX_DICTIONARY_IDS, np.count_nonzero(counts))
        ]
        escape = int(
            np.count_nonzero(
                counts[frequent_ids] >= len(ids) - counts[frequent_ids].sum()
            )
        )
        rank_by_id = np.full(len(counts), escape, np.uint16)
        rank_by_id[frequent_ids] = np.delete(np.arange(len(frequent_ids) + 1), escape)
        ranks = rank_by_id[ids]
        escaped = np.flatnonzero(ranks == escape)
        block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
        rank_words, rank_offsets = simple8b.pack(ranks, block_offsets)
        escape_words, escape_offsets = simple8b.pack(
            ids[escaped], np.searchsorted(escaped, block_offsets)
        )
        dictionary = np.insert(frequent_ids, escape, 0)
        return cls(
            escape,
            doc_ids,
            rank_words,
            escape_words,
            rank_offsets,
            escape_offsets,
            doc_lengths,
            dictionary,
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in [`start`, `stop`), or all by default, unpacking only the blocks that contain them."""
        stop = int(self.doc_lengths.sum()) if stop is None else stop
        start_block = start // IDS_PER_BLOCK
        end_block = -(-stop // IDS_PER_BLOCK)
        ranks = simple8b.unpack(
            self.rank_words[
                self.rank_offsets[start_block] : self.rank_offsets[end_block]
            ],
            np.uint16,
        )
        ids = self.palette.astype("<u4")[ranks]
        escape_words = self.escape_words[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        ids[ranks == self.escape] = simple8b.unpack(escape_words)
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]

    def to_bytes(self) -> bytes:
        sections = [
            section.astype(dtype).tobytes()
            for section, dtype in zip(self[1:], _SECTION_TYPES)
        ]
        body = b"".join(
            [struct.pack(_HEADER, self.escape, *map(len, self[1:])), *sections]
        )
        body += bytes(-len(body) % 8)
        return struct.pack(_PREFIX, _MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        """Deserialize a segment. Raises `ValueError` unless `data` is exactly one complete, uncorrupted segment."""
        body = memoryview(data)[struct.calcsize(_PREFIX) :]
        if data[: struct.calcsize(_PREFIX)] != struct.pack(
            _PREFIX, _MAGIC, zlib.crc32(body)
        ):
            raise ValueError("Not a segment of token ids, or a damaged one")
        escape, *lengths = struct.unpack_from(_HEADER, body)
        sections, offset = [], struct.calcsize(_HEADER)
        for length, dtype in zip(lengths, _SECTION_TYPES):
            sections.append(np.frombuffer(body, dtype, length, offset))
            offset += sections[-1].nbytes
        return cls(escape, *sections)
