"""Synthetic texts and DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Syllables and stop words for three synthetic languages.
LANGUAGES = {
    "aa": ("th er on an re ing ed nd".split(), "the of and is".split()),
    "bb": ("sch ein ung keit ü pf tz lich".split(), "der die und ist".split()),
    "cc": ("eau é oi ç ment qu è ier".split(), "le la et est".split()),
}
VOCABULARIES = {
    lang: [*map("".join, product(syllables, repeat=3)), *stop_words * 40]
    for lang, (syllables, stop_words) in LANGUAGES.items()
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 34, 5.6",
    "It's <|endoftext|> we'll  see,\n\n  won't we ?\r\n",
    "ÉTÉ été  ΟΔΟΣ İ ß  中文。\U0001f600　 \x00 \x1c a\x85 b",
    "w" * 5_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "id size key row rank score part start length offset ids set pattern host rule verdict fold copies "
    "component_id sequence_id digest vector shard _copies"
).split()


def generate_text(lang: str, num_words: int, seed: int) -> str:
    """Generate text from random words in a synthetic language."""
    return " ".join(
        random.Random(f"{lang}{seed}").choices(VOCABULARIES[lang], k=num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace up to ``num_replacements`` randomly chosen words with new ones."""
    words = text.split()
    for i in random.Random(seed).sample(
        range(len(words)), min(num_replacements, len(words))
    ):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with zero-based IDs and conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, enumerate(texts), "doc_id bigint, text string").repartition(3)
    )


def brute_force_components(
    sets: Mapping[int, set], has_edge: Callable[[set, set], bool]
) -> dict[int, int]:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    labels = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if labels[a] != labels[b] and sets[a] and has_edge(sets[a], sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
