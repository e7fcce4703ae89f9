"""Exact Jaccard similarity self-join on word shingles, using the size-aware heavy-light algorithm.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unshared shingles to reach the threshold. This eliminates most of a corpus.
3. Reduce each remaining set to a prefix of its rarest shingles. Light sets enumerate the two-element subsets of
   their prefix and join on them. Heavy sets, which would have too many subsets, scan the posting lists of single
   shingles. The light/heavy size boundary minimizes the computed cost, subject to no light set having more subsets
   than shingles. The index therefore never outgrows the sets, regardless of the number of near-duplicates.
4. Verify candidate pairs on the full sets and compute the connected components of the matches.

Shingles are represented as 64-bit hashes, so two distinct shingles collide with probability 2**-64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column
from tabulon.llm.arrays import RaggedArray, run_start_mask
from tabulon.llm.linking import (
    group_exact_duplicates,
    compute_prefixes,
    min_overlap,
    link_sets,
    eager_shuffle_cleanup,
    similar_pairs,
    propagate_to_duplicates,
)
from tabulon.llm.scanning import map_texts, text_slices
from tabulon.llm.shingles import SHINGLE_WORDS, shingle_sets
from tabulon.operators.components import connected_components
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import (
    materialize_for_join,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    choose_num_partitions,
)

# Upper limit for the light/heavy boundary: the number of subsets grows quadratically with set size.
_MAX_LIGHT_SET_SIZE = 1_000
_SHINGLES_PER_BUCKET = 1_000_000
_SHINGLES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the similarity join. ``sets`` and ``postings`` cover only candidate sets."""

    documents: DataFrame
    classes: DataFrame
    sets: DataFrame
    postings: DataFrame
    percent: int

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

        Pairs within an already connected component are skipped, so very large clusters stay cheap.
        """
        with eager_shuffle_cleanup(self.sets.sparkSession):
            labelled = propagate_to_duplicates(
                self.documents,
                self.classes,
                link_sets(self.postings, self.sets, self.percent),
            )
        return labelled.select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id"
        )

    def members(self) -> DataFrame:
        """Map each ``doc_id`` that has shingles to its ``representative``, the smallest id with the same set."""
        representatives = self.classes.where("size > 0").select(
            "digest", F.col("id").alias("representative"), KEY_COUNT_COLUMN
        )
        return join_summary(
            self.documents, representatives, ["digest"], width=4
        ).select("doc_id", "representative")

    def links(self) -> DataFrame:
        """Return every similar pair of representatives, with ``a`` < ``b``, and its ``similarity``.

        A cluster of n distinct but similar texts has up to n (n - 1) / 2 pairs; ``components`` avoids listing them.
        """
        return similar_pairs(self.postings, self.sets, self.percent)

    def link_counts(self) -> DataFrame:
        """Return the columns of ``components`` plus ``n_links``, the number of other documents each one matches.

        This is as expensive as ``links``. Exact duplicates are counted from their group size and never paired.
        """
        links, edge_count = materialize_with_count(self.links().select("a", "b"))
        directed_edges = links.selectExpr("stack(2, a, b, b, a) AS (id, other)")
        neighbours = directed_edges.join(
            self.classes.select(F.col("id").alias("other"), KEY_COUNT_COLUMN), "other"
        )
        neighbour_counts = neighbours.groupBy("id").agg(
            F.sum(KEY_COUNT_COLUMN).alias("beyond")
        )
        components = connected_components(
            links, edge_count=edge_count
        ).withColumnRenamed("node", "id")
        n_links = F.expr(
            f"IF(size > 0, {KEY_COUNT_COLUMN} - 1 + coalesce(beyond, 0), 0) AS n_links"
        )
        labelled = propagate_to_duplicates(
            self.documents,
            self.classes,
            components.join(neighbour_counts, "id"),
            n_links,
        )
        return labelled.select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
        )


def jaccard_join(
    docs: DataFrame,
    percent: int = 80,
    shingle_size: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
    boundary: int | None = None,
) -> JaccardJoin:
    """Index full texts for a self-join that matches shingle sets with Jaccard similarity of at least ``percent``.

    Null or blank texts have no shingles and no matches. ``key`` is an integer column: rows with a null key are
    dropped, and duplicate keys collapse to one document, whose text is chosen by hash. Other columns are ignored,
    and empty input gives empty output. ``boundary`` overrides the maximum light set size; it never changes the result.
    """
    if not 50 < percent <= 100:
        raise ValueError(
            "percent must be above 50, so that similar sets share a subset of two, and at most 100"
        )
    texts = docs.select(
        column(key).cast("bigint").alias("doc_id"),
        column(text).cast("string").alias("text"),
    )
    texts = texts.dropna(subset="doc_id")
    with eager_shuffle_cleanup(docs.sparkSession):
        summaries = texts.select(
            "doc_id", _summarize_shingles("text", shingle_size).alias("set")
        )
        documents, metrics = materialize_with_metrics(
            summaries.groupBy("doc_id")
            .agg(F.max("set").alias("set"))
            .select("doc_id", "set.*"),
            shingles=F.sum("size"),
        )
        classes = materialize(group_exact_duplicates(documents))
        candidates = _filter_candidates(
            classes,
            _count_unshared_shingles(
                texts, metrics["shingles"] or 0, percent, shingle_size
            ),
            percent,
        )
        sets = materialize(
            texts.join(materialize_for_join(candidates), "doc_id")
            .select(
                F.col("doc_id").alias("id"),
                "head",
                _summarize_shingles("text", shingle_size, with_elements=True).alias(
                    "set"
                ),
            )
            .groupBy("id")
            .agg(
                F.max_by("set", F.col("set.digest.head") == F.col("head")).alias("set")
            )
            .select("id", "set.size", "set.elements")
        )
        prefixes = materialize(compute_prefixes(sets, percent, meetings=2))
    if boundary is None:
        boundary = find_optimal_boundary(prefixes, _max_light_set_size(percent))
    return JaccardJoin(
        documents, classes, sets, _build_postings(prefixes, boundary, percent), percent
    )


def _filter_candidates(
    classes: DataFrame, unshared_counts: DataFrame, percent: int
) -> DataFrame:
    """Return the representative document of each set that may share enough shingles to reach the threshold."""
    with_counts = classes.join(
        unshared_counts, F.col("digest.head") == F.col("owner"), "left"
    )
    max_overlap = F.col("size") - F.coalesce("unshared", F.lit(0))
    candidates = with_counts.where(
        (F.col("size") > 1) & (max_overlap >= min_overlap(F.col("size"), percent))
    )
    return candidates.select(F.col("id").alias("doc_id"), "digest.head")


def _max_light_set_size(percent: int) -> int:
    """Return the size up to which every set has at most as many prefix subsets as shingles.

    Near-duplicates share subsets just as they share shingles. Without this cap, their long posting lists would
    make any number of subsets look cheap, even though the subsets' posting lists are just as long.
    """
    for size in range(1, _MAX_LIGHT_SET_SIZE + 1):
        max_prefix_length = size * (100 - percent) // 100 + 2
        if math.comb(int(max_prefix_length), 2) > size:
            return size - 1
    return _MAX_LIGHT_SET_SIZE


def find_optimal_boundary(
    prefixes: DataFrame, max_size: int = _MAX_LIGHT_SET_SIZE
) -> int:
    """Return the light/heavy size boundary, at most ``max_size``, that minimizes subsets plus scanned postings."""
    prefix_length = F.size("prefix").cast("double")
    scan_cost = F.aggregate(
        _drop_last("prefix")["holders"],
        F.lit(0.0),
        lambda acc, frequency: acc + frequency,
    )
    by_size = prefixes.where(F.col("size") <= max_size).groupBy("size")
    savings = [
        (0, 0.0),
        *sorted(
            by_size.agg(
                F.sum(scan_cost - prefix_length * (prefix_length - 1) / 2)
            ).collect()
        ),
    ]
    return savings[np.cumsum([saving for _, saving in savings]).argmax()][0]


def _drop_last(col_name: str) -> Column:
    return F.slice(col_name, 1, F.size(col_name) - 1)


def _build_postings(prefixes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Index light sets by shingle pair; index heavy sets, and sets large enough to match them, by single shingle."""
    passthrough_cols = ["id", "size", "typical"]
    subset_postings = (
        prefixes.where(F.col("size") <= boundary)
        .select("*", F.posexplode("prefix.element").alias("place", "second"))
        .select(
            "*", F.explode(F.slice("prefix.element", 1, F.col("place"))).alias("first")
        )
        .select(
            F.xxhash64("first", "second").alias("key"),
            *passthrough_cols,
            F.expr("shared - place + 1").alias("reach"),
        )
    )
    shingle_postings = (
        prefixes.where(F.col("size") * 100 >= (boundary + 1) * percent)
        .select(
            *passthrough_cols,
            "shared",
            F.posexplode(_drop_last("prefix")["element"]).alias("place", "key"),
        )
        .select("key", *passthrough_cols, F.expr("shared - place").alias("reach"))
    )
    return subset_postings.unionByName(shingle_postings)


def _digest(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles), "<i8")


def _summarize_shingles(
    text: str, shingle_size: int, with_elements: bool = False
) -> Column:
    """Return a struct with the 128-bit ``digest``, ``size`` and optionally ``elements`` of each text's shingle set."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        sets = RaggedArray.of_rows(list(shingle_sets(texts, shingle_size)), np.uint64)
        digest_halves = np.array([_digest(shingles) for shingles in sets]).T
        fields = {
            "digest": pa.StructArray.from_arrays(list(digest_halves), ["head", "tail"]),
            "size": sets.lengths,
        }
        if with_elements:
            fields["elements"] = sets.to_longs()
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    elements_field = ", elements: array<bigint>" if with_elements else ""
    return_type = f"struct<digest: struct<head: bigint, tail: bigint>, size: bigint{elements_field}>"
    return map_texts(text, return_type, lambda: summarize_batch)


def _count_unshared_shingles(
    texts: DataFrame, num_shingles: int, percent: int, shingle_size: int
) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each set (``owner``, the head of its digest).

    It is enough to sample one hash range, somewhat wider than the fraction of shingles a similar set may lack;
    each sampled shingle is checked against all documents. Shingles are shuffled as packed 32-bit fingerprints, at most
    two per shingle per batch. Collisions and unsampled shingles only lower the count, so no set is wrongly pruned.
    """
    sample_fraction = min(1.0, 1.6 * (1 - percent / 100))
    num_buckets = choose_num_partitions(
        texts.sparkSession,
        int(num_shingles * sample_fraction),
        100_000,
        _SHINGLES_PER_BUCKET,
    )
    range_end = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[int, np.ndarray] = {}
        buffer_size = 0
        for chunk in (
            chunk for batch in batches for _, chunk in text_slices(batch["text"])
        ):
            for shingles in shingle_sets(chunk, shingle_size):
                buffer[_digest(shingles)[0]] = sampled = shingles[
                    : np.searchsorted(shingles, range_end)
                ].copy()
                buffer_size += len(sampled) + 1
            if buffer_size >= _SHINGLES_PER_BATCH:
                yield _bucket_shingles(buffer, num_buckets)
                buffer, buffer_size = {}, 0
        yield _bucket_shingles(buffer, num_buckets)

    def count_unshared(bucket: pa.Table) -> pa.Table:
        fingerprints = _deserialize_array(bucket["marks"], np.uint32)
        owners = _deserialize_array(bucket["owners"], np.int64)
        order = np.argsort(fingerprints)
        run_starts = np.append(run_start_mask(fingerprints[order]), True)
        unshared_owners, counts = np.unique(
            owners[order[run_starts[:-1] & run_starts[1:]]], return_counts=True
        )
        return pa.table(
            _serialize_buckets(
                unshared_owners % num_buckets,
                owners=unshared_owners,
                counts=counts.astype(np.uint32),
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        owners, owner_indices = np.unique(
            _deserialize_array(bucket["owners"], np.int64), return_inverse=True
        )
        totals = np.bincount(
            owner_indices, _deserialize_array(bucket["counts"], np.uint32)
        )
        return pa.table({"owner": owners, "unshared": totals.astype(np.int64)})

    fingerprint_buckets = texts.select("text").mapInArrow(
        emit_fingerprints, "bucket int, marks binary, owners binary"
    )
    partial_counts = fingerprint_buckets.groupBy("bucket").applyInArrow(
        count_unshared, "bucket int, owners binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "owner bigint, unshared bigint"
    )


def _bucket_shingles(sets: dict[int, np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Hash-partition the shingles of distinct sets, with their owners, into one row per bucket."""
    shingles = RaggedArray.of_rows(list(sets.values()), np.uint64)
    order = np.argsort(shingles.values)
    sorted_hashes = shingles.values[order]
    keep_mask = np.ones(len(sorted_hashes), bool)
    keep_mask[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = False
    hashes = shingles.values[keep_mask]
    owners = np.repeat(np.array(list(sets), np.int64), shingles.lengths)[keep_mask]
    return _serialize_buckets(
        (hashes >> np.uint64(32)) % np.uint64(num_buckets),
        marks=hashes.astype(np.uint32),
        owners=owners,
    )


def _serialize_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with that bucket's values from each column serialized as binary."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    serialized = {
        name: RaggedArray(values[order], offsets).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), **serialized}
    )


def _deserialize_array(chunks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_pylist()), dtype)
