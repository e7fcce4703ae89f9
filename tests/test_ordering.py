import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from tabulon.operators import ordering, sampling
from tabulon.operators.ordering import (
    desc_nulls_last,
    first_per_entity,
    latest_per_key,
    page,
    with_row_index,
    with_running_totals,
)
from tests.support import make_df, collect_sorted_rows, to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Skewed data with a dominant group, a null group, a single-row group, duplicate values and non-contiguous keys."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"key": rng.permutation(5000)[:1501] - 100, "value": rng.integers(0, 9, 1501)}
    )
    pdf["group"] = ["lone", *rng.choice(["hot", "cold", None], 1500, p=[0.8, 0.1, 0.1])]
    pdf["hash"] = [hashlib.md5(f"0:{key}".encode()).hexdigest() for key in pdf.key]
    return pdf


@pytest.fixture(scope="module")
def df(spark, rows):
    return make_df(
        spark, rows.values[:, :3], "key bigint, value bigint, group string"
    ).repartition(5)


def collect_by_key(df, column):
    return dict(collect_sorted_rows(df.select("key", column)))


def test_row_index_within_groups(df, rows):
    expected = rows.sort_values(["value", "key"], ascending=[False, True])
    groups = expected.groupby("group", dropna=False)
    indexed_df = with_row_index(
        df, [desc_nulls_last("value"), "key"], by=["group"], size="size"
    )
    assert collect_by_key(indexed_df, "position") == dict(
        zip(expected.key, groups.cumcount())
    )
    assert collect_by_key(indexed_df, "size") == dict(
        zip(expected.key, groups.key.transform("size"))
    )
    assert with_row_index(df.limit(0), ["key"]).count() == 0


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals(df, rows, by):
    expected = rows.sort_values("key").assign(everything=0)
    values = expected.groupby(by or "everything", dropna=False).value
    totals_df = with_running_totals(df, ["key"], ["value"], by)
    assert collect_by_key(totals_df, "value_so_far") == dict(
        zip(expected.key, values.cumsum())
    )
    assert collect_by_key(totals_df, "value_total") == dict(
        zip(expected.key, values.transform("sum"))
    )


@pytest.mark.parametrize("shallow_end", [10, 10_000])
def test_pagination_follows_global_order_with_nulls_last(
    df, rows, monkeypatch, shallow_end
):
    monkeypatch.setattr(ordering, "SHALLOW_PAGE_END", shallow_end)
    expected = list(
        enumerate(rows.sort_values(["group", "key"], ascending=[False, True]).key)
    )
    for offset in (100, 1400):
        page_df = page(df, [desc_nulls_last("group"), "key"], 200, offset).select(
            "position", "key"
        )
        assert collect_sorted_rows(page_df) == expected[offset : offset + 200]


def test_first_and_latest_rows(spark):
    df = make_df(
        spark,
        [(1, 3, "late", 3), (1, 1, None, 1), (1, 2, "early", None), (2, 1, None, None)],
        "k int, t int, a string, b int",
    )
    assert collect_sorted_rows(first_per_entity(df, "k", "t", ["a", "b"])) == [
        (1, "early", 1),
        (2, None, None),
    ]
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["t"]).select("k", "t")) == [
        (1, 3),
        (2, 1),
    ]


@pytest.mark.parametrize("digits", [1, 3])
def test_stratified_split_selects_lowest_hashes(df, rows, monkeypatch, digits):
    monkeypatch.setattr(sampling, "_DIGITS_PER_PASS", digits)
    monkeypatch.setattr(sampling, "_BUCKETS", 16**digits)
    expected = {}
    for _, group in rows.sort_values("hash").groupby("group", dropna=False):
        split_names = ["test"] * math.ceil(len(group) / 10) + [
            "validation"
        ] * math.ceil(len(group) / 4)
        expected |= dict(zip(group.key, split_names + ["train"] * len(group)))
    assert (
        collect_by_key(
            sampling.split_random(
                df, "key", {"test": 0.1, "validation": 0.25}, "group"
            ),
            "split",
        )
        == expected
    )


def test_split_fractions_are_treated_as_exact_decimals(spark):
    assert (
        sampling.split_random(spark.range(100), "id", {"test": 0.07})
        .where("split = 'test'")
        .count()
        == 7
    )
    split_df = sampling.split_ordered(
        spark.range(100), "id", {"a": 0.29, "b": 0.001}, "c"
    )
    assert collect_sorted_rows(split_df.groupBy("split").max("id")) == [
        ("a", 28),
        ("c", 99),
    ]
    assert sampling.split_random(spark.range(0), "id", {"test": 0.5}).count() == 0


def test_samples_have_exact_sizes_and_are_nested(df, rows):
    keys_by_hash = list(rows.sort_values("hash").key)
    for size, kwargs in [
        (750, {"fraction": 0.5}),
        (7, {"rows": 7}),
        (0, {"rows": 0}),
        (1501, {"rows": 9999}),
    ]:
        assert set(
            collect_by_key(sampling.sample_exact(df, "key", **kwargs), "value")
        ) == set(keys_by_hash[:size])
    assert set(
        collect_by_key(sampling.sample_exact(df, "key", rows=7, seed=1), "value")
    ) != set(keys_by_hash[:7])


def test_downsampling_balances_classes_and_is_empty_if_one_is_missing(df, rows):
    balanced_df = sampling.downsample_majority(
        df.where("group IN ('hot', 'cold')"), "key", "group", ["hot", "cold"]
    )
    assert set(to_pandas(balanced_df).group.value_counts()) == {
        (rows.group == "cold").sum()
    }
    assert (
        sampling.downsample_majority(df, "key", "group", ["hot", "absent"]).count() == 0
    )


def test_fold_and_band_assignment(df, rows):
    folds, bands = {}, {}
    for _, group in rows.groupby("group", dropna=False):
        folds |= {
            key: fold
            for fold, keys in enumerate(np.array_split(sorted(group.key), 7))
            for key in keys
        }
        bands |= {
            key: i * 10 // len(group)
            for i, key in enumerate(group.sort_values("hash").key)
        }
    assert collect_by_key(sampling.with_folds(df, "key", 7, "group"), "fold") == folds
    assert collect_by_key(sampling.with_bands(df, "key", 10, "group"), "band") == bands
