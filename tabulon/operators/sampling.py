"""Deterministic samples, splits and folds of exact size.

Rows are selected in ``seeded_hash(key)`` order. Instead of a global sort, a few aggregation passes find
the hash cutoff for each split; selection is then a simple comparison, and input rows are never shuffled.
Keys must be unique and not null.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, first_match, seeded_hash
from tabulon.functions.numbers import divide_truncated
from tabulon.operators.ordering import with_row_index
from tabulon.runtime import collect_bounded

MAX_STRATA = 200

_HASH_DIGITS = 32
_DIGITS_PER_PASS = 3
_BUCKETS = 16**_DIGITS_PER_PASS
_ABOVE_EVERY_HASH = "g"

Quotas = Callable[[Mapping[Any, int]], Mapping[Any, Sequence[int]]]


def exact_share(share: float | Fraction) -> Fraction:
    """Convert ``share`` to an exact fraction, avoiding floating-point error: 0.1 of 30 rows is exactly 3."""
    return Fraction(str(share))


class _HashCutoff(NamedTuple):
    """A cutoff at offset ``skip`` in the bucket of ``rows`` rows whose hash starts with ``prefix``."""

    prefix: str
    skip: int = 0
    rows: int = 0


def find_hash_cutoffs(
    df: DataFrame, key: str, quotas: Quotas, stratum: str | None = None, seed: int = 0
) -> dict[Any, list[str]]:
    """For each stratum and quota q, find a cutoff string with exactly q of the stratum's hashes below it.

    ``quotas`` maps stratum sizes to their quotas. Each pass counts rows by a longer hash prefix, only in
    buckets with an unresolved cutoff: two passes handle ten million rows and four handle 10^14.
    """
    hashed_df = df.select(
        (column(stratum) if stratum else F.lit(None)).alias("stratum"),
        seeded_hash(key, seed).alias("hash"),
    )
    digits = _DIGITS_PER_PASS
    counts = _prefix_counts(hashed_df, digits, MAX_STRATA * _BUCKETS)
    if len(counts) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} classes in {stratum}")
    sizes = {name: sum(buckets.values()) for name, buckets in counts.items()}
    cutoffs = {
        name: [
            _refine_cutoff(_HashCutoff("", quota), counts[name])
            for quota in stratum_quotas
        ]
        for name, stratum_quotas in quotas(sizes).items()
    }
    while digits < _HASH_DIGITS and (
        unresolved := [c for group in cutoffs.values() for c in group if c.skip]
    ):
        bucket_filters = {
            name: F.substring("hash", 1, digits).isin(
                [c.prefix for c in group if c.skip]
            )
            for name, group in cutoffs.items()
        }
        digits = (
            _HASH_DIGITS
            if max(c.rows for c in unresolved) <= _BUCKETS
            else digits + _DIGITS_PER_PASS
        )
        counts = _prefix_counts(
            hashed_df.where(value_for_stratum("stratum", bucket_filters)),
            digits,
            len(unresolved) * _BUCKETS,
        )
        cutoffs = {
            name: [_refine_cutoff(c, counts[name]) for c in group]
            for name, group in cutoffs.items()
        }
    return {name: [c.prefix for c in group] for name, group in cutoffs.items()}


def _prefix_counts(
    hashed_df: DataFrame, digits: int, limit: int
) -> dict[Any, dict[str, int]]:
    counts_df = hashed_df.groupBy("stratum", F.substring("hash", 1, digits)).count()
    counts = defaultdict(dict)
    for name, prefix, row_count in collect_bounded(
        counts_df, limit, "hash buckets: too many classes"
    ):
        counts[name][prefix] = row_count
    return counts


def _refine_cutoff(cutoff: _HashCutoff, counts: Mapping[str, int]) -> _HashCutoff:
    if not cutoff.skip:
        return cutoff
    prefixes = sorted(prefix for prefix in counts if prefix.startswith(cutoff.prefix))
    offsets = list(accumulate((counts[prefix] for prefix in prefixes), initial=0))
    index = bisect_right(offsets, cutoff.skip) - 1
    if index == len(prefixes):
        return _HashCutoff(_ABOVE_EVERY_HASH)
    return _HashCutoff(
        prefixes[index], cutoff.skip - offsets[index], counts[prefixes[index]]
    )


def value_for_stratum(stratum: str | None, values: Mapping[Any, Any]) -> Column:
    """Look up each row's stratum in ``values``. Without a stratum column, all rows use the key None."""
    stratum_col = column(stratum) if stratum else F.lit(None)
    return first_match(
        [(stratum_col.eqNullSafe(name), value) for name, value in values.items()]
    )


def split_random(
    df: DataFrame,
    key: str,
    shares: Mapping[str, float],
    stratum: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``split`` column, assigning ``shares`` (rounded up) in hash order and the remainder to ``train``.

    If ``stratum`` is given, the split is stratified by that column.
    """

    def compute_quotas(sizes: Mapping[Any, int]) -> dict[Any, list[int]]:
        return {
            name: list(
                accumulate(
                    math.ceil(row_count * exact_share(share))
                    for share in shares.values()
                )
            )
            for name, row_count in sizes.items()
        }

    key_hash = seeded_hash(key, seed)
    split_exprs = {
        name: first_match(
            [(key_hash < cutoff, split) for cutoff, split in zip(cutoffs, shares)],
            "train",
        )
        for name, cutoffs in find_hash_cutoffs(
            df, key, compute_quotas, stratum, seed
        ).items()
    }
    return df.withColumn(
        "split", value_for_stratum(stratum, split_exprs).cast("string")
    )


def with_bands(
    df: DataFrame, key: str, bands: int, stratum: str | None = None, seed: int = 0
) -> DataFrame:
    """Add a ``band`` column; rows with ``band < b`` are a random ``b / bands`` of each stratum, rounded up."""

    def compute_quotas(sizes: Mapping[Any, int]) -> dict[Any, list[int]]:
        return {
            name: [-(-row_count * band // bands) for band in range(1, bands)]
            for name, row_count in sizes.items()
        }

    def build_bisect_sql(cutoffs: Sequence[str], first_band: int = 0) -> str:
        if not cutoffs:
            return str(first_band)
        mid = len(cutoffs) // 2
        left = build_bisect_sql(cutoffs[:mid], first_band)
        right = build_bisect_sql(cutoffs[mid + 1 :], first_band + mid + 1)
        return f"IF(band < '{cutoffs[mid]}', {left}, {right})"

    band_exprs = {
        name: F.expr(build_bisect_sql(cutoffs))
        for name, cutoffs in find_hash_cutoffs(
            df, key, compute_quotas, stratum, seed
        ).items()
    }
    return df.withColumn("band", seeded_hash(key, seed)).withColumn(
        "band", value_for_stratum(stratum, band_exprs).cast("int")
    )


def split_ordered(
    df: DataFrame, key: str, shares: Mapping[str, float], default_split: str
) -> DataFrame:
    """Add a ``split`` column, assigning ``shares`` (rounded down) in key order and the remainder to ``default_split``.

    Only the key column is sorted, to find the split boundaries.
    """
    ranked_df = with_row_index(df.select(column(key)), [key], size="size")
    size = F.col("size")
    end = F.lit(0)
    boundary_conditions = {}
    for split, share in shares.items():
        fraction = exact_share(share)
        end = end + divide_truncated(
            size.cast("decimal(19,0)") * fraction.numerator, F.lit(fraction.denominator)
        )
        boundary_conditions[split] = F.col("position") == end - 1
    last_keys = ranked_df.agg(
        *(F.max(F.when(cond, column(key))) for cond in boundary_conditions.values())
    ).first()
    rules = [
        (column(key) <= last_key, split)
        for split, last_key in zip(shares, last_keys)
        if last_key is not None
    ]
    return df.withColumn("split", first_match(rules, default_split))


def sample_exact(
    df: DataFrame,
    key: str,
    fraction: float | None = None,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``rows`` rows, or a ``fraction`` of all rows rounded half-even, without replacement.

    For a given seed, a smaller sample is a subset of a larger one.
    """
    if (fraction is None) == (rows is None):
        raise ValueError("give either a fraction or a number of rows")

    def compute_quotas(sizes: Mapping[Any, int]) -> dict[Any, list[int]]:
        return {
            name: [round(n * exact_share(fraction)) if rows is None else rows]
            for name, n in sizes.items()
        }

    return _sample_by_quota(df, key, compute_quotas, None, seed)


def downsample_majority(
    df: DataFrame, key: str, label: str, classes: Sequence[Any], seed: int = 0
) -> DataFrame:
    """Randomly downsample each class to the size of the rarest of ``classes``. Returns no rows if one is absent."""

    def compute_quotas(sizes: Mapping[Any, int]) -> dict[Any, list[int]]:
        return dict.fromkeys(sizes, [min(sizes.get(name, 0) for name in classes)])

    return _sample_by_quota(df, key, compute_quotas, label, seed)


def _sample_by_quota(
    df: DataFrame, key: str, quotas: Quotas, stratum: str | None, seed: int
) -> DataFrame:
    upper_bounds = {
        name: cutoffs[0]
        for name, cutoffs in find_hash_cutoffs(df, key, quotas, stratum, seed).items()
    }
    return df.where(
        seeded_hash(key, seed) < value_for_stratum(stratum, upper_bounds).cast("string")
    )


def fold_ends(rows: int, folds: int) -> list[int]:
    """Return the exclusive end offset of each contiguous fold. Sizes differ by at most one, larger folds first."""
    base_size, remainder = divmod(rows, folds)
    return list(accumulate(base_size + (fold < remainder) for fold in range(folds)))


def with_folds(
    df: DataFrame, key: str, folds: int, stratum: str | None = None
) -> DataFrame:
    """Add a ``fold`` column of contiguous folds in key order, sized by ``fold_ends``, per ``stratum`` if given.

    Only the keys are sorted, to find the fold boundaries.
    """
    keys_df = df.select(
        column(stratum) if stratum else F.lit(None).cast("int"), column(key)
    ).toDF("stratum", "key")
    ranked_df = with_row_index(keys_df, ["stratum", "key"])
    strata = collect_bounded(
        ranked_df.groupBy("stratum").agg(F.min("position"), F.count("*")),
        MAX_STRATA,
        "classes",
    )
    boundaries = {
        name: [start + end - 1 for end in fold_ends(row_count, folds)]
        for name, start, row_count in strata
    }
    is_boundary = F.col("position").isin(
        [position for positions in boundaries.values() for position in positions]
    )
    key_by_position = dict(
        ranked_df.where(is_boundary).select("position", "key").collect()
    )
    fold_exprs = {
        name: first_match(
            [
                (column(key) <= key_by_position[position], fold)
                for fold, position in enumerate(positions)
            ]
        )
        for name, positions in boundaries.items()
    }
    return df.withColumn("fold", value_for_stratum(stratum, fold_exprs).cast("int"))


def with_batches(
    df: DataFrame, order_by: Sequence[str | Column], size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``batch_id`` column for consecutive batches of ``size`` rows per group. Only the last may be smaller."""
    ranked_df = with_row_index(df, order_by, "batch_id", by)
    return ranked_df.withColumn(
        "batch_id", divide_truncated(F.col("batch_id"), F.lit(size))
    )


def class_sizes(df: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count of each class."""
    return dict(
        collect_bounded(
            df.groupBy(column(label)).count(), MAX_STRATA, f"classes in {label}"
        )
    )


def balanced_weights(sizes: Mapping[Any, float]) -> dict[Any, float]:
    """Return per-row weights that give every class the same total weight: ``n / (classes * n_class)``."""
    return {
        name: sum(sizes.values()) / len(sizes) / class_size
        for name, class_size in sizes.items()
    }
