"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is compressed with every
dictionary and assigned the language with the smallest output. Classification requires no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, nested_literal, seeded_uniform
from tabulon.llm.arrays import RaggedArray
from tabulon.llm.scanning import map_texts
from tabulon.operators.ordering import top_per_group
from tabulon.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Over 99.5% of held-out texts in a known language reach this margin, while few in an unknown language do.
MIN_MARGIN = 0.04

# Compress long texts in blocks; otherwise back-references would point into the text instead of the dictionary.
_BLOCK_BYTES = 2048
# Zstandard stores a block uncompressed unless compression saves space. This padding ensures it always does.
_PADDING = bytes(48)
# Long runs without spaces, as in Chinese or Thai, are split into multiple dictionary entries.
_WORD = r"\S{1,24}"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    def identify(
        self, text: str | Column = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Classify each text without truncation, returning a struct of ``lang``, ``margin`` and ``rejected``.

        The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best, or over
        an empty dictionary if only one language is known. Ties go to the more frequent language. A text with a
        margin below ``min_margin`` keeps its prediction but is marked rejected. Null texts, texts without letters,
        and all texts scored by a model with no languages are rejected as ``und`` with margin 0.
        """

        def build_classifier() -> Callable[[pa.Array], pa.Array]:
            labels = np.array([*self.dictionaries, UNDETERMINED])
            contents = [*self.dictionaries.values(), b"", b""][
                : max(2, len(self.dictionaries))
            ]
            compressors = [_build_compressor(content) for content in contents]

            def classify(texts: pa.Array) -> pa.Array:
                sizes = _compressed_sizes(texts, compressors)
                best_indices = sizes[:, : max(1, len(self.dictionaries))].argmin(axis=1)
                best_sizes = sizes[np.arange(len(texts)), best_indices]
                has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                    zero_copy_only=False
                )
                langs = np.where(has_letter, labels[best_indices], UNDETERMINED)
                margins = np.where(
                    has_letter, 1 - best_sizes / np.sort(sizes, axis=1)[:, 1], 0.0
                )
                rejected = (margins < min_margin) | (langs == UNDETERMINED)
                return pa.StructArray.from_arrays(
                    [langs, margins, rejected], ["lang", "margin", "rejected"]
                )

            return classify

        return map_texts(
            text,
            "struct<lang: string, margin: double, rejected: boolean>",
            build_classifier,
        )


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 1_000,
    words_per_language: int = 12_000,
) -> LanguageModel:
    """Build the dictionaries from a seeded sample of at most ``texts_per_language`` distinct texts per language.

    Rows with a null language, or a null or blank text, contribute no words; an empty table gives a model with no
    languages. Each word counts once per text, so duplicates and repetitive text cannot dominate a dictionary.
    """
    labelled = docs.select(
        column(lang).cast("string").alias("lang"),
        column(text).cast("string").alias("text"),
    )
    labelled = labelled.dropna()
    sample_key = seeded_uniform(F.col("text"))
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(collect_bounded(counts_df, MAX_LANGUAGES, "languages"))
    fractions = {
        name: 1.2 * texts_per_language / max(count, 1) for name, count in counts.items()
    }
    oversampled = labelled.where(
        sample_key < nested_literal(fractions, "map<string, double>")[F.col("lang")]
    ).distinct()
    sample = top_per_group(oversampled, ["lang"], [sample_key], texts_per_language)

    def build_language_dictionary(texts: pa.Table) -> pa.Table:
        return pa.table(
            {
                "lang": texts["lang"][:1],
                "content": [_build_dictionary(texts["text"], words_per_language)],
            }
        )

    contents = dict(
        sample.groupBy("lang")
        .applyInArrow(build_language_dictionary, "lang string, content binary")
        .collect()
    )
    langs_by_frequency = sorted(contents, key=lambda name: (-counts[name], name))
    return LanguageModel(
        {name: bytes(contents[name]) for name in langs_by_frequency if contents[name]}
    )


def _build_dictionary(texts: pa.ChunkedArray, max_words: int) -> bytes:
    """Concatenate the top words, placing the most frequent last, where back-references to them are shortest."""
    counts = Counter(
        word
        for text in pc.utf8_lower(texts)
        for word in set(re.findall(_WORD, text.as_py()))
    )
    top_words = sorted(
        counts, key=lambda word: (counts[word], zlib.crc32(word.encode()), word)
    )[-max_words:]
    return "".join(f" {word}" for word in top_words).encode()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=_BLOCK_BYTES,
        dict_size=1 << 17,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8) + b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes of each lowercased text for each compressor."""
    blocks, block_offsets = [], []
    for text in RaggedArray.of_texts(pc.utf8_lower(texts)):
        normalized = b" " + text.tobytes().replace(b"\n", b" ")
        block_offsets.append(len(blocks))
        blocks += [
            normalized[i : i + _BLOCK_BYTES] + b" " + _PADDING
            for i in range(0, len(normalized), _BLOCK_BYTES)
        ]
    sizes = np.array(
        [
            [len(compressor.compress(block)) for block in blocks]
            for compressor in compressors
        ]
    )
    return np.add.reduceat(sizes, block_offsets, axis=1).T
