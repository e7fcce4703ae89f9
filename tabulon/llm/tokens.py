"""Tokenize text with a ``tokenizers`` file, using a per-task cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from tabulon.llm.arrays import RaggedArray, lengths_to_offsets
from tabulon.llm.scanning import byte_membership_mask, map_texts

# Token ids are stored in binary columns as little-endian unsigned integers of this many bytes.
ID_BYTES = 4
ENCODING_SLICE_BYTES = 2 << 20

_REMEMBERED_WORDS = 500_000
_REMEMBERED_IDS = 8_000_000
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Per-word encoding is enabled only if it produces the same ids as full-text encoding on these samples.
_TRIAL_TEXTS = [
    "",
    "It's one, two.\nThree  four,\n\n five...\t'll x'd 12,5 3.14 a1. a.b, e.g., (z).\n",
    " Été, ÇA où. Straße\u00a0 e\u0301 \u0301a ΟΔΟΣ 中文 。\u3000 \U0001f600 of the \r\n end  ",
    f"{_LATIN_LETTERS} {' '.join(_LATIN_LETTERS)}",
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, serialized with each task, and the EOS id appended to every document.

    With ``special_as_text``, strings such as ``<|endoftext|>`` inside a text are encoded as ordinary text.
    """

    definition: str
    end_id: int
    special_as_text: bool = False

    @staticmethod
    def load(
        name: str, end_id: int, folder: str | None = None, special_as_text: bool = False
    ) -> Vocabulary:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return Vocabulary(path.read_text("utf-8"), end_id, special_as_text)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_as_text
        return tokenizer

    def largest_id(self) -> int:
        """Return the largest token id that can appear in a document."""
        return max(self.end_id, *self.tokenizer().get_vocab().values())

    def ids(self, text: str | Column = "text") -> Column:
        """Encode each full text as binary token ids followed by the EOS id. Null or empty text yields only the EOS id."""

        def build_transform() -> Callable[[pa.Array], pa.Array]:
            encoder = Encoder(self)
            return lambda texts: encoder.encode(texts).to_binary()

        return map_texts(text, "binary", build_transform, ENCODING_SLICE_BYTES)


class Encoder:
    """Per-task text encoder with a bounded cache of token ids by word.

    Caching requires that tokens never cross word boundaries. Tokenizers that fail this check on the sample texts
    fall back to full-text encoding.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        self._end_id = vocabulary.end_id
        self._spelling = {
            ord(letter): self._spelled(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        self._forget()
        sample_ids = self._encode_by_word(pa.array(_TRIAL_TEXTS))
        self.works_by_word = [ids.tolist() for ids in sample_ids] == self._encode_whole(
            _TRIAL_TEXTS
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text and append the EOS id. ``texts`` must not contain nulls."""
        ids = (
            self._encode_by_word(texts)
            if self.works_by_word
            else _to_ragged_array(self._encode_whole(texts.to_pylist()))
        )
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self._end_id),
            ids.offsets + np.arange(len(ids.offsets)),
        )

    def _forget(self) -> None:
        self._row_of: dict[str, int] = {}
        self._known = _to_ragged_array([])

    def _spelled(self, text: str) -> str:
        """Normalize and pre-tokenize ``text`` into the form passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        if (
            len(self._row_of) > _REMEMBERED_WORDS
            or len(self._known.values) > _REMEMBERED_IDS
        ):
            self._forget()
        text = RaggedArray.of_texts(texts)
        boundaries = _word_ends(text)
        dict_encoded = (
            RaggedArray(text.values, boundaries).to_binary().dictionary_encode()
        )
        words = dict_encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        rows = np.fromiter(
            map(self._row_of.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(rows < 0)
        rows[cache_misses] = len(self._row_of) + np.arange(len(cache_misses))
        self._row_of.update(zip(words[cache_misses], rows[cache_misses].tolist()))
        self._known = self._known.followed_by(self._encode_words(words[cache_misses]))
        ids = self._known.take(rows).take(dict_encoded.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def _encode_words(self, words: np.ndarray) -> RaggedArray:
        """Encode each word. Words of only Latin letters go directly to the model, which is three times as fast."""
        is_latin_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for word in words:
            if is_latin_word(word):
                ids += [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, "<u4"), np.array(offsets))


def _word_ends(text: RaggedArray) -> np.ndarray:
    """Return split offsets: at text ends, before whitespace or punctuation following a word, and after a lone newline."""
    data = text.values
    # In UTF-8, non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    ends_non_space = data > 0x20
    ends_non_space[1:] &= data[:-1] != 0xC2
    ends_non_space[2:] &= ~byte_membership_mask(data[:-2], b"\xe1\xe2\xe3")
    # Every character with the lead byte C3 is a Latin-1 letter, except the multiplication and division signs.
    is_ascii_letter = byte_membership_mask(
        data, _LATIN_LETTERS.encode("ascii", "ignore")
    )
    ends_letter = is_ascii_letter.copy()
    ends_letter[1:] |= (data[:-1] == 0xC3) & ~byte_membership_mask(
        data[1:], b"\x97\xb7"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & byte_membership_mask(
        data[1:], b" \n"
    ) | ends_letter[:-1] & byte_membership_mask(data[1:], b".,")
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == 0x0A) & is_ascii_letter[1:]
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


def _to_ragged_array(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain.from_iterable(rows), "<u4"),
        lengths_to_offsets([len(row) for row in rows]),
    )
