"""Convert texts to sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tabulon.llm.arrays import hash_sequences, sorted_unique
from tabulon.llm.scanning import Words

SHINGLE_WORDS = 5


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text with fewer words yields a single
    shingle covering all of them, and a text with no words yields an empty set.
    """
    words = Words.between_spaces(texts).hashes()
    num_shingles = max(0, len(words.values) - shingle_size + 1)
    shingles = hash_sequences(
        [words.values[shift : shift + num_shingles] for shift in range(shingle_size)]
    )
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            yield sorted_unique(shingles[start : end - shingle_size + 1])
        else:
            yield np.array(
                (
                    [xxhash.xxh3_64_intdigest(words.values[start:end])]
                    if end > start
                    else []
                ),
                np.uint64,
            )
