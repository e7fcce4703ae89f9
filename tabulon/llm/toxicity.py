"""Detect toxic passages as maximal scoring segments of token log-odds.

Each token is scored by its log-likelihood ratio of toxic to clean text, so clean text has a negative expected
score and toxic passages form high-scoring segments. Under Karlin-Altschul extreme-value statistics, a clean
text of n tokens contains on average ``K n exp(-S)`` segments scoring at least S. This gives each passage a
p-value adjusted for text length, and the surprisals of the significant passages sum to the text's evidence.
Scoring requires no shuffle. See ``toxicity_training`` for model fitting.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tabulon.llm.arrays import HashIndex
from tabulon.llm.scanning import Words, map_texts
from tabulon.llm.segments import maximal_segments

# Byte lengths of the word prefixes used as stems.
STEM_BYTES = (4, 6)

_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "log_odds": pa.float64(),
            "p_value": pa.float64(),
        }
    )
)
_RESULT_SCHEMA = (
    "struct<score: double, toxic: boolean, "
    "passages: array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>>"
)


class Passage(NamedTuple):
    """A maximal segment: its row, its first and last token indices within the whole batch, and its score."""

    row: int
    first: int
    last: int
    log_odds: float


@dataclass(frozen=True)
class LogOdds:
    """Sorted hashes of words or stems, and their positive scores."""

    hashes: np.ndarray
    scores: np.ndarray

    def fill(self, scores: np.ndarray, token_hashes: np.ndarray) -> None:
        """Update ``scores`` in place for the tokens found in this lookup table."""
        token_indices, table_indices = HashIndex(self.hashes).find(token_hashes)
        scores[token_indices] = self.scores[table_indices]


@dataclass(frozen=True)
class Lexicon:
    """Scores tokens by exact word, falling back to the longest matching stem and then the negative ``background``."""

    words: LogOdds
    stems: LogOdds
    background: float

    def passages(self, words: Words) -> list[Passage]:
        """Return all maximal segments of each text."""
        scores = np.zeros(len(words.starts))
        for length in STEM_BYTES:
            self.stems.fill(scores, words.hashes(length).values)
        self.words.fill(scores, words.hashes().values)
        hits = np.flatnonzero(scores)
        passages = []
        for row, (start, end) in enumerate(
            pairwise(np.searchsorted(hits, words.offsets).tolist())
        ):
            if start < end:
                row_hits = hits[start:end]
                prefix_sums = np.cumsum(scores[row_hits]) + self.background * (
                    row_hits - row_hits[0] - np.arange(len(row_hits))
                )
                segments = maximal_segments(
                    zip((prefix_sums - scores[row_hits]).tolist(), prefix_sums.tolist())
                )
                passages += [
                    Passage(row, row_hits[first], row_hits[last], score)
                    for first, last, score in segments
                ]
        return passages


@dataclass(frozen=True)
class Calibration:
    """The Karlin-Altschul constant K and the logistic curve that maps evidence to a probability."""

    rate: float
    significance: float
    intercept: float = 0.0
    slope: float = 1.0

    def surprise(self, log_odds: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return each passage's surprisal (negative log p-value) given its text's token count, or 0 if not significant."""
        log_expected = np.log(self.rate * token_counts) - log_odds
        log_p_value = np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        surprisal = -np.minimum(log_p_value, log_expected)
        return np.where(surprisal > -math.log(self.significance), surprisal, 0.0)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic, given the total surprisal of its passages."""
        return 0.5 + 0.5 * np.tanh(
            (self.intercept + self.slope * np.log1p(evidence)) / 2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores and their calibration."""

    lexicon: Lexicon
    calibration: Calibration

    def assess(self, text: str | Column = "text") -> Column:
        """Score each full text, returning a struct of ``score`` (0 to 1), ``toxic`` (score >= 0.5) and ``passages``.

        ``passages`` lists every significant passage as a ``[start, end)`` range of code points. Texts without any,
        including null and empty texts, get the minimum score. Equal texts get equal results.
        """
        return map_texts(text, _RESULT_SCHEMA, lambda: self._assess)

    def _assess(self, texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        passages = self.lexicon.passages(words)
        rows, first_tokens, last_tokens = (
            np.array([passage[:3] for passage in passages], np.int64).reshape(-1, 3).T
        )
        log_odds = np.array([passage.log_odds for passage in passages])
        surprisal = self.calibration.surprise(log_odds, np.diff(words.offsets)[rows])
        scores = self.calibration.probability(np.bincount(rows, surprisal, len(texts)))

        continuation_bytes = np.flatnonzero(words.text.values >> 6 == 2)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                words.text.offsets[rows],
                words.starts[first_tokens],
                words.ends[last_tokens],
            )
        )
        is_significant = surprisal > 0
        passage_structs = pa.StructArray.from_arrays(
            [
                values[is_significant]
                for values in (
                    starts - text_starts,
                    ends - text_starts,
                    log_odds,
                    np.exp(-surprisal),
                )
            ],
            type=_PASSAGES_ARROW_TYPE.value_type,
        )
        offsets = np.searchsorted(
            rows[is_significant], np.arange(len(texts) + 1)
        ).astype(np.int32)
        passages_by_row = pa.ListArray.from_arrays(offsets, passage_structs)
        return pa.StructArray.from_arrays(
            [scores, scores >= 0.5, passages_by_row], ["score", "toxic", "passages"]
        )
