"""Vectorized word splitting and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import column
from tabulon.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64

# Tasks process texts in slices of roughly this size to bound the memory used by temporary arrays.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
_NOT_WHITE_SPACE = bytes(byte for byte in range(256) if byte not in WHITE_SPACE)
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive row slices and their texts, up to ``max_bytes`` each.

    Nulls become empty strings. A text that exceeds the limit is yielded whole in its own slice.
    """
    filled = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(filled).to_numpy() + 1)
    start = 0
    while start < len(filled):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end), filled[start:end]
        start = end


def map_texts(
    text: str | Column,
    return_type: str,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Transform slices of a text column in an Arrow UDF. ``factory`` builds the transform once per task."""

    @F.arrow_udf(return_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = factory()
        for texts in batches:
            yield from (
                transform(text_slice) for _, text_slice in text_slices(texts, max_bytes)
            )

    return scan(column(text).cast("string"))


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``members``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(members)] = 1
    return np.frombuffer(bytearray(data).translate(lookup_table.tobytes()), bool)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, stored as byte ranges of ``text.values`` and grouped per text by ``offsets``."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def between_spaces(texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        text = RaggedArray.of_texts(pc.ascii_lower(texts))
        return Words._runs(text, byte_membership_mask(text.values, _NOT_WHITE_SPACE))

    @staticmethod
    def of_letters(texts: pa.Array) -> Words:
        """Extract lowercased runs of letters and digits in any script.

        Outside ASCII, U+0080 to U+00BF and U+2000 to U+303F are delimiters; all other code points count as letters.
        """
        text = RaggedArray.of_texts(pc.utf8_lower(texts))
        data = text.values
        in_word = byte_membership_mask(data, _LETTERS_AND_DIGITS)
        lead_indices = np.flatnonzero(byte_membership_mask(data, b"\xc2\xe2\xe3"))
        delimiters = lead_indices[
            (data[lead_indices] != 0xE3) | (data[lead_indices + 1] == 0x80)
        ]
        in_word[delimiters] = in_word[delimiters + 1] = in_word[
            delimiters[data[delimiters] != 0xC2] + 2
        ] = False
        return Words._runs(text, in_word)

    @staticmethod
    def _runs(text: RaggedArray, in_word: np.ndarray) -> Words:
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(text, starts, ends, np.searchsorted(starts, text.offsets))

    def hashes(self, prefix_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        data = self.text.values
        starts = self.starts
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        u64_view = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        hashes = splitmix64(
            splitmix64(lengths.view(np.uint64))
            ^ (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_block = (
                u64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ next_block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                data[starts[i] : starts[i] + lengths[i]]
            )
        return RaggedArray(hashes, self.offsets)


def word_count(text: str | Column) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return map_texts(
        text,
        "bigint",
        lambda: lambda texts: pa.array(np.diff(Words.between_spaces(texts).offsets)),
    )
