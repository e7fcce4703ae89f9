"""SpotSigs fingerprints: chains of content words that follow stopwords.

Stopwords are frequent in prose but rare in menus and advertisements, so the signatures capture a page's main
content rather than the short boilerplate around it. A fingerprint is the sorted set of a text's signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column
from tabulon.llm.arrays import HashIndex, RaggedArray, hash_sequences, sorted_unique
from tabulon.llm.linking import (
    group_exact_duplicates,
    compute_prefixes,
    link_sets,
    eager_shuffle_cleanup,
    propagate_to_duplicates,
)
from tabulon.llm.scanning import Words, map_texts
from tabulon.runtime import materialize

# Articles, auxiliary verbs, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the this that it is are was were be has have and or as at by for from in of on to with
    der die das den dem des ein eine ist sind war hat nicht sich und oder auf für im mit von zu
    le la les un une du est sont pas que qui et ou au avec dans de en par pour sur
    el los las una del es son no se y o al con para por
    """.split())
SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor and ``chain_length`` words, taking every ``spot_distance``-th content word after it.

    Any non-anchor word is a content word, and only the last of consecutive anchors starts a chain. Chains are
    truncated at the end of the text. If a text would yield no signatures, every word is both anchor and content.
    The same applies within any run of at least ``long_stretch`` words without an anchor, so a list or prose in
    another language keeps its signatures even when a stopword appears next to it.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    long_stretch: int = 16

    def fingerprint(self, text: str | Column = "text") -> Column:
        """Return the sorted, distinct signatures of each full text, ignoring case and punctuation.

        The result is empty if the text is null or has no letters or digits. Equal texts have equal fingerprints.
        """

        def build_transform() -> Callable[[pa.Array], pa.Array]:
            anchors = HashIndex(
                sorted_unique(
                    Words.of_letters(pa.array([" ".join(self.anchors)])).hashes().values
                )
            )
            return lambda texts: self._signatures(
                Words.of_letters(texts).hashes(), anchors
            ).to_longs()

        return map_texts(text, "array<bigint>", build_transform)

    def near_duplicates(
        self,
        docs: DataFrame,
        threshold_pct: int = 80,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Cluster documents connected by a ``fingerprint_similarity`` of at least ``threshold_pct`` percent.

        Returns ``doc_id``, ``n_signatures`` and ``component_id``, the smallest id in the connected component.
        Fingerprints are partitioned by length and compared only within the same or adjacent partitions, using the
        posting lists of their rarest signatures. This filtering loses no matches. Empty fingerprints never match.

        ``key`` must be an integer column. Rows with a null key are dropped, and duplicate keys resolve to the
        maximum fingerprint. Empty input yields no rows.
        """
        if not 0 < threshold_pct < 100:
            raise ValueError("percent must lie between 0 and 100")
        fingerprints_df = docs.select(
            column(key).cast("bigint").alias("doc_id"),
            self.fingerprint(text).alias("elements"),
        )
        digest = F.struct(
            F.xxhash64("elements").alias("head"),
            F.xxhash64(F.lit(1), "elements").alias("tail"),
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            deduped_df = (
                fingerprints_df.dropna(subset="doc_id")
                .groupBy("doc_id")
                .agg(F.max("elements").alias("elements"))
            )
            documents_df = materialize(
                deduped_df.withColumns(
                    {"digest": digest, "size": F.size("elements").cast("bigint")}
                )
            )
            sets_df = materialize(
                group_exact_duplicates(
                    documents_df, F.first("elements").alias("elements")
                )
            )
            partition = length_partition(F.col("size"), threshold_pct)
            postings_df = (
                materialize(compute_prefixes(sets_df, threshold_pct))
                .withColumn("partition", F.explode(F.array(partition, partition + 1)))
                .select("*", F.posexplode("prefix.element").alias("place", "signature"))
                .withColumns(
                    {
                        "key": F.xxhash64("partition", "signature"),
                        "reach": F.expr("shared - place"),
                    }
                )
            )
            labelled_df = propagate_to_duplicates(
                documents_df, sets_df, link_sets(postings_df, sets_df, threshold_pct)
            )
        return labelled_df.select(
            "doc_id", F.col("size").alias("n_signatures"), "component_id"
        )

    def _signatures(self, words: RaggedArray, anchors: HashIndex) -> RaggedArray:
        rows = words.row_numbers
        is_anchor = np.zeros(len(rows), bool)
        is_anchor[anchors.find(words.values)[0]] = True
        is_spot = np.zeros(len(rows), bool)
        is_spot[:-1] = is_anchor[:-1] & ~is_anchor[1:] & (rows[:-1] == rows[1:])
        text_has_no_spots = (
            np.bincount(rows[is_spot], minlength=len(words.lengths)) == 0
        )[rows]
        run_ids = np.cumsum(is_anchor | (np.diff(rows, prepend=-1) != 0))
        in_long_run = (
            ~is_anchor
            & (np.bincount(run_ids, ~is_anchor) >= self.long_stretch)[run_ids]
        )
        spots = np.flatnonzero(is_spot | text_has_no_spots | in_long_run)
        is_content = ~is_anchor | text_has_no_spots

        content = np.append(words.values[is_content], np.uint64(0))
        content_rows = np.append(rows[is_content], -1)
        next_content_indices = np.cumsum(is_content)[spots]
        chain = [words.values[spots]]
        for step in range(1, self.chain_length + 1):
            indices = np.minimum(
                next_content_indices + step * self.spot_distance - 1, len(content) - 1
            )
            chain.append(
                np.where(
                    content_rows[indices] == rows[spots], content[indices], np.uint64(0)
                )
            )
        truncated_hashes = hash_sequences(chain) >> np.uint64(64 - SIGNATURE_BITS)
        signatures = RaggedArray(
            truncated_hashes, np.searchsorted(spots, words.offsets)
        )
        return RaggedArray.of_rows(
            [sorted_unique(row_signatures) for row_signatures in signatures], np.uint64
        )


def length_partition(size: Column, threshold_pct: int) -> Column:
    """Bucket set sizes into geometrically growing ranges so that similar sets fall in the same or adjacent partitions."""
    return F.floor(F.log(size) / (math.log(100 / threshold_pct) + 1e-9))


def fingerprint_similarity(
    left: str | Column, right: str | Column, at_least: float = 0.0
) -> Column:
    """Compute the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1.

    Pairs whose sizes alone rule out a similarity of ``at_least`` skip the comparison and score 0.
    """
    sizes = F.size(column(left)), F.size(column(right))
    intersection_size = F.size(F.array_intersect(column(left), column(right)))
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < at_least, 0.0)
        .otherwise(intersection_size / (sizes[0] + sizes[1] - intersection_size))
    )
