"""Exact clustering of similar sets using an inverted index, without all-pairs comparison in large clusters.

Sets are rows of ``id``, ``size`` and distinct ``elements``. Prefix filtering orders all elements rarest first, so two
sets whose Jaccard similarity reaches ``percent`` must share a prefix element. A posting adds a set to the posting
list ``key``, with its ``reach``: an upper bound on its overlap with any set that shares no earlier list with it.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import with_pushdown_barrier
from tabulon.operators.components import connected_components
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    session_settings,
)

# Per-task limit on a list's postings on each side of the self-join, and on the pairs verified for one set.
_BLOCK = 1_000
# Switch to exhaustive pairing once it takes at most this many comparisons per posting.
_COMPARISONS_PER_POSTING = 16


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete each step's shuffle files as soon as its result is materialized."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of elements a set must share with any similar set."""
    return F.call_function("div", size.cast("bigint") * percent + 99, F.lit(100))


def compute_prefixes(sets: DataFrame, percent: int, meetings: int = 1) -> DataFrame:
    """Compute each set's ``prefix``, sized so that similar sets share at least ``meetings`` prefix elements.

    Elements unique to one set are skipped, and ``shared`` counts the rest. The prefix lists each ``element`` with
    the number of sets containing it (``holders``). ``typical`` is highest for the set a cluster's members derive from.
    Sets with too few shared elements to reach the threshold are dropped.
    """
    exploded = sets.select("id", "size", F.explode("elements").alias("element"))
    frequencies = (
        exploded.groupBy("element")
        .agg(F.count("*").alias(KEY_COUNT_COLUMN))
        .where(F.col(KEY_COUNT_COLUMN) > 1)
    )
    with_frequencies = join_summary(
        exploded,
        frequencies.withColumn("holders", F.col(KEY_COUNT_COLUMN)),
        ["element"],
    )
    sorted_sets = with_frequencies.groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "element"))).alias("ordered"),
        F.count("*").alias("shared"),
        (F.sum("holders") / F.col("size")).alias("typical"),
    )
    overlap_slack = F.col("shared") - min_overlap(F.col("size"), percent)
    prefix = F.slice("ordered", 1, (overlap_slack + meetings).cast("int"))
    return sorted_sets.where(overlap_slack >= 0).select(
        "id", "size", "shared", "typical", prefix.alias("prefix")
    )


def link_sets(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Label each set (``id``) that is similar to another with the smallest id of its ``component``.

    ``postings`` has ``key``, ``id``, ``size``, ``reach`` and ``typical``. Each posting list is first compared with one
    pivot, its most typical set, which connects a cluster of near-duplicates in linear time. A list is resolved once
    its remaining sets are all connected. This repeats while it is cost-effective, then all cross-component pairs in
    the unresolved lists are compared, so the result equals the connected components of all similar pairs.
    """
    pending = postings.select("key", "id", "size", "reach", "typical")
    links = None
    prev_comparisons = math.inf
    while True:
        with_pivots = materialize(_with_pivots(pending, percent))
        pairs = with_pivots.where(
            _passes_positional_filter(
                F.struct("size", "reach"), F.col("pivot"), percent
            )
        )
        new_links = _verified(
            pairs.select(F.col("id").alias("a"), F.col("pivot.id").alias("b"), "crowd"),
            sets,
            percent,
        )
        links, components = _merge_links(links, new_links)
        labelled = with_pivots.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        unresolved_lists, cost = materialize_with_metrics(
            _unresolved_posting_lists(labelled),
            postings=F.sum(KEY_COUNT_COLUMN),
            comparisons=F.sum(F.col("outsiders") * 1.0 * F.col(KEY_COUNT_COLUMN)),
        )
        if not cost["postings"]:
            return components
        unresolved_postings = materialize(
            join_summary(labelled.drop("pivot"), unresolved_lists, ["key"])
        )
        if (
            not _COMPARISONS_PER_POSTING * cost["postings"]
            < cost["comparisons"]
            < prev_comparisons / 2
        ):
            return _merge_links(
                links,
                _verified(
                    _remaining_pairs(unresolved_postings, percent), sets, percent
                ),
            )[1]
        pending = unresolved_postings.select(*pending.columns)
        prev_comparisons = cost["comparisons"]


def similar_pairs(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return each pair of similar sets once, with ``a`` < ``b``, and its ``similarity``."""
    singletons = materialize(postings).withColumn("component", F.col("id"))
    with_stats = join_summary(
        singletons,
        _unresolved_posting_lists(singletons).withColumn(
            "crowd", F.col(KEY_COUNT_COLUMN)
        ),
        ["key"],
    )
    return _verified(_remaining_pairs(with_stats, percent), sets, percent)


def _passes_positional_filter(left: Column, right: Column, percent: int) -> Column:
    return F.least(left["reach"], right["reach"]) * (100 + percent) >= percent * (
        left["size"] + right["size"]
    )


def _with_pivots(postings: DataFrame, percent: int) -> DataFrame:
    """Return non-pivot postings that can still match within their list, with its ``pivot`` and length (``crowd``)."""
    posting = F.struct("size", "reach")
    rank = F.struct(
        _passes_positional_filter(posting, posting, percent).alias("leads"),
        "typical",
        "id",
        "size",
        "reach",
    )
    list_stats = postings.groupBy("key").agg(
        F.max(rank).alias("pivot"),
        F.min("size").alias("smallest"),
        F.count("*").alias(KEY_COUNT_COLUMN),
    )
    # The smaller set of a similar pair passes the filter against itself, so a list without such a set has no match.
    candidate_lists = list_stats.where(
        (F.col(KEY_COUNT_COLUMN) > 1) & F.col("pivot.leads")
    ).withColumn("crowd", F.col(KEY_COUNT_COLUMN))
    smallest = F.struct(F.col("smallest").alias("size"), "reach")
    with_stats = join_summary(postings, candidate_lists, ["key"], width=8)
    return with_stats.where(
        (F.col("id") != F.col("pivot.id"))
        & _passes_positional_filter(posting, smallest, percent)
    ).drop("smallest")


def _unresolved_posting_lists(labelled: DataFrame) -> DataFrame:
    """Return lists spanning several components, with the largest (``main``) and a count of sets outside it."""
    component_counts = labelled.groupBy("key", "component").count()
    list_stats = component_counts.groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.sum("count").alias(KEY_COUNT_COLUMN),
    )
    return list_stats.where("outsiders > 0")


def _remaining_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Generate cross-component candidate pairs per posting list, splitting long lists into a grid of blocks."""
    num_row_blocks = F.ceil(F.col("outsiders") / _BLOCK)
    num_col_blocks = F.ceil(F.col("crowd") / _BLOCK)
    posting = F.struct("id", "size", "reach", "component")
    non_main_postings = postings.where("component != main").select(
        "key",
        _block_id("id", num_row_blocks).alias("row"),
        _explode_block_ids(num_col_blocks).alias("column"),
        posting.alias("one"),
        "main",
        "crowd",
    )
    all_postings = postings.select(
        "key",
        _explode_block_ids(num_row_blocks).alias("row"),
        _block_id("id", num_col_blocks).alias("column"),
        posting.alias("other"),
    )
    is_canonical_pair = F.expr(
        "other.component = main OR one.component < other.component"
    )
    can_match = _passes_positional_filter(F.col("one"), F.col("other"), percent)
    pairs = non_main_postings.join(all_postings, ["key", "row", "column"]).where(
        is_canonical_pair & can_match
    )
    return pairs.select(
        F.col("one.id").alias("a"), F.col("other.id").alias("b"), "crowd"
    )


def _block_id(name: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(name), num_blocks)


def _explode_block_ids(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs ``(a, b)`` that reach the threshold. Pairs from long lists are salted to avoid skew."""
    pairs = materialize(
        candidates.groupBy("a", "b")
        .agg(F.ceil(F.max("crowd") / _BLOCK).alias("blocks"))
        .withColumns(
            {
                "a_block": _block_id("b", F.col("blocks")),
                "b_block": _block_id("a", F.col("blocks")),
            }
        )
    )
    with_sets = pairs
    for side in ("a", "b"):
        join_keys = pairs.select(side, f"{side}_block").distinct()
        elements = join_keys.join(
            sets.select(
                F.col("id").alias(side), F.col("elements").alias(f"{side}_set")
            ),
            side,
        )
        with_sets = with_sets.join(elements, [side, f"{side}_block"])
    with_overlap = with_sets.withColumn(
        "common",
        with_pushdown_barrier(
            F.size(F.array_intersect("a_set", "b_set")).cast("bigint")
        ),
    )
    overlap = F.col("common")
    union_size = F.size("a_set") - overlap + F.size("b_set")
    return with_overlap.where(100 * overlap >= percent * union_size).select(
        "a", "b", (overlap / union_size).alias("similarity")
    )


def _merge_links(
    links: DataFrame | None, found: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the union of the existing and new links, and its connected components."""
    all_links, edge_count = materialize_with_count(
        found if links is None else links.unionByName(found)
    )
    components = connected_components(
        all_links, edge_count=edge_count
    ).withColumnRenamed("node", "id")
    return all_links, broadcast_if_small(components, 2 * edge_count)


def group_exact_duplicates(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group documents by ``digest`` and ``size``, using each group's smallest ``doc_id`` as its ``id``."""
    return documents.groupBy("digest", "size").agg(
        F.min("doc_id").alias("id"), F.count("*").alias(KEY_COUNT_COLUMN), *extra_aggs
    )


def propagate_to_duplicates(
    documents: DataFrame, classes: DataFrame, components: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Add each duplicate group's ``component_id`` and ``extra_cols`` to its documents. Empty sets are not duplicates."""
    component = F.coalesce("component", "id").alias("component")
    labels = classes.join(components, "id", "left").select(
        "digest", component, KEY_COUNT_COLUMN, *extra_cols
    )
    labelled = join_summary(documents, labels, ["digest"], width=4 + len(extra_cols))
    return labelled.withColumn(
        "component_id", F.expr("IF(size > 0, component, doc_id)")
    )
