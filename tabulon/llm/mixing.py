"""Mix sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by membership pattern, and a minimum-cost flow determines how many words each pattern
allocates to each source. Each pattern's documents are then given cumulative offsets in a seeded order, repeated
every epoch, and each source takes the documents whose midpoint falls in its offset interval. If an interval would
end inside a document, a few neighbouring documents are reordered to align it with a document boundary. Texts are
read once and never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabulon.functions.columns import column
from tabulon.llm.flow import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from tabulon.llm.scanning import word_count
from tabulon.operators.ordering import with_running_totals
from tabulon.runtime import collect_bounded, materialize_for_join, materialize
from tabulon.sources.tables import literal_table

MAX_PATTERNS = 100_000

# Reordering stays within a bucket of this many consecutive documents. The last bucket may be up to twice as large.
_BUCKET_SIZE = 64
# Document sizes are quantized so that a bucket holds at most this many units.
_UNITS_PER_BUCKET = 1 << 20

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mix:
    """The sampled documents and the per-source allocation plan.

    ``documents`` has ``doc_id``, ``sources``, ``size``, ``copies``, ``taken`` (copies times size) and ``credits``,
    the copies attributed to each source. ``sources`` has ``source``, ``source_size``, ``target`` and ``routed``,
    which is below the target only when overlapping sources together would exceed the epoch limit.
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> Mix:
    """Sample whole documents, each at most ``max_epochs`` times, to fill ``budget_fraction`` of the corpus size.

    ``source`` holds a name or a list of names; null and an empty list map to the source None. ``weights`` maps
    names to weights, or is a function that returns that mapping given all names in code point order, None last.
    Sources without a weight get no allocation. ``size`` defaults to the word count of ``text``; documents whose size
    is null or 0 are never sampled. Every row is a document, even if its key is null or duplicated, and an empty table
    gives an empty mix. A source's allocation is usually met exactly, and at worst is off by half a document at
    either end of each interval.
    """
    is_array = isinstance(docs.schema[source].dataType, ArrayType)
    source_array = (column(source) if is_array else F.array(column(source))).cast(
        "array<string>"
    )
    source_names = F.when(
        F.size(source_array) > 0, F.array_sort(F.array_distinct(source_array))
    ).otherwise(F.array(F.lit(None)))
    doc_size = (
        word_count("text")
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    projection = (
        column(key).alias("doc_id"),
        F.to_json(source_names).alias("pattern"),
        doc_size.alias("size"),
    )
    doc_sizes = materialize(docs.select(*projection))

    totals = sorted(
        collect_bounded(
            doc_sizes.groupBy("pattern").sum("size"),
            MAX_PATTERNS,
            "membership patterns",
        )
    )
    pattern_sizes = {tuple(json.loads(pattern)): total for pattern, total in totals}
    source_sizes = _source_sizes(pattern_sizes)
    source_weights = weights(list(source_sizes)) if callable(weights) else weights
    if min(source_weights.values(), default=0) < 0:
        raise ValueError("weights must not be negative")
    targets = allocate_capped_shares(
        budget_fraction * sum(pattern_sizes.values()),
        {name: source_weights.get(name, 0) for name in source_sizes},
        {name: max_epochs * total for name, total in source_sizes.items()},
    )
    allocations = solve_min_cost_flow(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        max_epochs,
    )

    allocated_totals = Counter()
    for allocation in allocations.values():
        allocated_totals.update(allocation)
    plan = [
        (name, total, targets[name], allocated_totals[name])
        for name, total in source_sizes.items()
    ]
    return Mix(
        _compute_copy_counts(
            doc_sizes,
            {
                pattern: allocation
                for (pattern, _), allocation in zip(totals, allocations.values())
            },
            seed,
        ),
        literal_table(
            docs.sparkSession,
            plan,
            "source string, source_size bigint, target double, routed bigint",
        ),
    )


def _source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    totals = Counter()
    for pattern, size in pattern_sizes.items():
        totals.update(dict.fromkeys(pattern, size))
    return {
        name: totals[name]
        for name in sorted(totals, key=lambda name: (name is None, name))
    }


def _source_intervals(allocation: Mapping[Source, int]) -> list[dict]:
    return [
        {"source": name, "end": end, "words": allocation[name]}
        for name, end in zip(allocation, accumulate(allocation.values()))
    ]


def _compute_copy_counts(
    doc_sizes: DataFrame, allocations: Mapping[str, Mapping[Source, int]], seed: int
) -> DataFrame:
    """Compute how many times each document is sampled."""
    intervals = [
        (pattern, _source_intervals(allocation))
        for pattern, allocation in allocations.items()
    ]
    schema = "pattern string, stretches array<struct<source: string, end: bigint, words: bigint>>"
    intervals_df = F.broadcast(literal_table(doc_sizes.sparkSession, intervals, schema))
    aligned = _align_to_intervals(
        _with_cumulative_offsets(doc_sizes, seed), intervals_df
    )

    def count_midpoints_before(offset: Column) -> Column:
        """Count the epochs in which the document's midpoint precedes ``offset``, computed in half-word units."""
        midpoint = 2 * F.col("size_so_far") - F.col("size")
        epoch_size = 2 * F.col("size_total")
        return F.call_function(
            "div", 2 * offset - midpoint + epoch_size - 1, epoch_size
        )

    def count_source_copies(interval: Column) -> Column:
        midpoint_count = count_midpoints_before(
            interval["end"]
        ) - count_midpoints_before(interval["end"] - interval["words"])
        source_copies = F.when(F.col("size") > 0, midpoint_count).otherwise(0)
        return F.struct(
            interval["source"].alias("source"), source_copies.alias("copies")
        )

    with_source_copies = aligned.join(intervals_df, "pattern").select(
        "doc_id",
        F.col("stretches.source").alias("sources"),
        "size",
        F.transform("stretches", count_source_copies).alias("credits"),
    )
    total_copies = F.aggregate(
        "credits.copies", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return with_source_copies.withColumn("copies", total_copies).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def _with_cumulative_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's bucket (``shelf``) and end offset. Running totals distribute a large pattern across tasks."""
    with_sort_key = doc_sizes.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "doc_id"), "docs": F.lit(1)}
    )
    with_totals = with_running_totals(
        with_sort_key, ["draw", "doc_id", "size"], ["size", "docs"], by=["pattern"]
    )
    bucket_id = F.expr(
        f"least((docs_so_far - 1) div {_BUCKET_SIZE}, docs_total div {_BUCKET_SIZE} - 1) AS shelf"
    )
    return materialize(
        with_totals.select(
            "pattern", bucket_id, "doc_id", "size", "size_total", "size_so_far"
        )
    )


def _align_to_intervals(doc_offsets: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Reorder the buckets in which an interval ends inside a document. There is at most one per interval."""
    cuts = F.transform("stretches.end", lambda end: F.try_mod(end, F.col("size_total")))
    with_cuts = doc_offsets.join(intervals_df, "pattern").select(
        *doc_offsets.columns, cuts.alias("cuts")
    )
    split_docs = with_cuts.where(
        "exists(cuts, cut -> size_so_far - size < cut AND cut < size_so_far)"
    )
    bucket_keys = ["pattern", "shelf"]
    misaligned_buckets = materialize_for_join(split_docs.select(bucket_keys).distinct())

    def reorder_bucket(docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("size_so_far")
        sizes = docs["size"].to_pylist()
        start = docs["size_so_far"][-1].as_py() - sum(sizes)
        order = order_for_cuts(sizes, [cut - start for cut in docs["cuts"][0].as_py()])
        end_offsets = pa.array(
            [start + end for end in accumulate(sizes[i] for i in order)], pa.int64()
        )
        return (
            docs.take(order)
            .drop_columns(["cuts", "size_so_far"])
            .append_column("size_so_far", end_offsets)
        )

    reordered = (
        with_cuts.join(misaligned_buckets, bucket_keys, "left_semi")
        .groupBy(bucket_keys)
        .applyInArrow(reorder_bucket, doc_offsets.schema)
    )
    return doc_offsets.join(misaligned_buckets, bucket_keys, "left_anti").unionByName(
        reordered
    )


def order_for_cuts(sizes: Sequence[int], cuts: Sequence[int]) -> list[int]:
    """Return a permutation that puts an item boundary as close as possible to each cut point, lowest cut first."""
    total = sum(sizes)
    unit = max(1, -(-total // _UNITS_PER_BUCKET))
    order = []
    remaining = {i: round(size / unit) for i, size in enumerate(sizes)}
    for cut in sorted(cut for cut in set(cuts) if 0 < cut < total):
        for i in _closest_subset_sum(
            remaining, round((cut - sum(sizes[j] for j in order)) / unit)
        ):
            order.append(i)
            del remaining[i]
    return [*order, *remaining]


def _closest_subset_sum(sizes: Mapping[int, int], target: int) -> list[int]:
    """Return the items whose sum is closest to ``target``, preferring earlier ones. Sums are tracked as bitsets."""
    *suffix_sums, all_sums = accumulate(
        reversed(sizes.values()), lambda acc, size: acc | acc << size, initial=1
    )
    reachable_sums = (
        total for total, bit in enumerate(reversed(f"{all_sums:b}")) if bit == "1"
    )
    remaining = min(reachable_sums, key=lambda total: abs(total - target))
    selected = []
    for (item, size), later_sums in zip(sizes.items(), reversed(suffix_sums)):
        if size <= remaining and later_sums >> (remaining - size) & 1:
            selected.append(item)
            remaining -= size
    return selected
