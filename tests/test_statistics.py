import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulon.operators.cleaning import (
    find_constant_columns,
    delete_where,
    drop_constant_columns,
    fill_median,
    filter_funnel,
    filter_sigma_outliers,
)
from tabulon.operators.correlation import correlation_matrix, top_correlated_columns
from tabulon.operators.distributions import (
    box_plot_stats,
    density_curve,
    histogram,
    shares,
    threshold_impact,
)
from tabulon.operators.quantiles import quantiles
from tabulon.operators.reshaping import drop_columns_containing
from tests.support import make_df, collect_sorted_rows, to_pandas


@pytest.mark.usefixtures("many_partitions")
def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "hot value": [7.0] * 400 + list(rng.normal(7, 3, 601)),
        "pair": [1.0, 2.0],
        "single": [5.0],
        None: [3.0, 9.0, 4.0],
    }
    rows = [(group, x) for group, values in groups.items() for x in [*values, None]] + [
        ("empty", None)
    ]
    probabilities = {"low": 0.0, "tenth": 0.1, "median": 0.5, "high": 1.0}
    actual = quantiles(
        make_df(spark, rows, "g string, x double"), "x", probabilities, ["g"]
    ).collect()
    assert {row.g: list(row[1:]) for row in actual} == {
        group: pytest.approx(np.quantile(values, list(probabilities.values())))
        for group, values in groups.items()
    }


def test_correlation_is_pairwise_and_null_for_constants(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)).cumsum(axis=1), columns=list("abc")
    ).assign(flat=0.1, gone=np.nan)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = make_df(
        spark,
        pdf.replace(np.nan, None).values,
        ", ".join(f"{name} double" for name in pdf),
    )
    actual = to_pandas(correlation_matrix(df, df.columns)).pivot(
        index="column_a", columns="column_b"
    )
    np.testing.assert_allclose(actual["correlation"], pdf.corr())
    np.testing.assert_equal(
        actual["pairs"].values, (pdf.notna().T.astype(int) @ pdf.notna()).values
    )
    assert collect_sorted_rows(correlation_matrix(df.limit(0), ["a"])) == [
        ("a", "a", 0, None)
    ]


def test_histogram_bin_edges(spark):
    df = make_df(spark, zip([-10.0, -1e-20, 0.0, 9.9, 10.0, 10.1, None]), "x double")
    assert collect_sorted_rows(histogram(df, "x", -10, 10, 4).select("bin", "n")) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_thresholds_count_strictly_larger_values(spark):
    df = make_df(spark, zip([-5.0, 10.0, 10.5, 20.0, None]), "x double")
    assert collect_sorted_rows(threshold_impact(df, "x", range(10, 40, 10))) == [
        (10, 2, 50.0),
        (20, 0, 0.0),
        (30, 0, 0.0),
    ]


def test_density_integrates_to_one_and_requires_two_distinct_values(spark):
    df = make_df(
        spark,
        [("a", 1.0), ("a", 1.0), ("a", 4.0), ("flat", 2.0), ("flat", 2.0)],
        "g string, x double",
    )
    curve = to_pandas(density_curve(df, "x", range(-20, 21), ["g"]))
    assert set(curve.g) == {"a"} and curve.density.sum() == pytest.approx(1)


def test_box_plot_stats(spark):
    df = make_df(
        spark,
        [(x, None) for x in (-9.0, 2.0, 2.0, 3.0, 4.0, 4.0, 4.0, 7.0, 7.5)],
        "x double, none double",
    )
    assert collect_sorted_rows(box_plot_stats(df, df.columns)) == [
        ("none", 0, *[None] * 5, 0, 0),
        ("x", 9, 2.0, 4.0, 4.0, 2.0, 7.0, 1, 1),
    ]


def test_shares_keep_null_groups(spark):
    df = make_df(
        spark,
        [(None, "a"), (None, "a"), (None, "b"), (None, None), ("g", "a")],
        "g string, x string",
    )
    assert [row[-1] for row in collect_sorted_rows(shares(df, ["x"], ["g"]))] == [
        100.0,
        50.0,
        25.0,
        25.0,
    ]


def test_sigma_filter_computes_column_bounds_on_remaining_rows(spark):
    inliers = [(i % 2, i % 2) for i in range(30)]
    filtered_df, bounds = filter_sigma_outliers(
        make_df(spark, [*inliers, (100, 100), (0, 6), (None, None)], "a int, b int"),
        ["a", "b"],
    )
    assert filtered_df.count() == 31 and [entry["rows_before"] for entry in bounds] == [
        33,
        32,
    ]
    assert filter_sigma_outliers(make_df(spark, [(1.0,), (None,)], "a double"), ["a"])[
        0
    ].collect() == [(None,)]


def test_cleaning_steps(spark):
    df = make_df(
        spark,
        [(1, 5, None), (2, 5, None), (None, None, None)],
        "a int, same_2 int, none double",
    )
    assert collect_sorted_rows(delete_where(df, F.col("a") == 1).select("a")) == [
        (2,),
        (None,),
    ]
    assert collect_sorted_rows(fill_median(df, ["a", "none"]).select("a", "none")) == [
        (1.0, None),
        (1.5, None),
        (2.0, None),
    ]
    assert find_constant_columns(df, df.columns) == ["same_2"]
    assert drop_columns_containing(df, ["e_", "x"]).columns == ["a", "none"]
    rules = {"known": F.col("a") > 0, "large": F.col("a") > 1}
    assert collect_sorted_rows(filter_funnel(df, rules)) == [
        (1, "known", 3, 2, 1),
        (2, "large", 2, 1, 1),
    ]


def test_constant_columns_have_null_correlation_across_many_rows_and_partitions(spark):
    df = spark.range(0, 50_000, 1, 3).selectExpr(
        "nullif(id % 3, 0) AS g",
        "1e9 + sin(id) AS y",
        "7D AS a",
        "IF(id % 7 = 0, NULL, 3D) AS b",
        "0.1D AS c",
    )
    matrix = correlation_matrix(
        df.withColumn("d", 2 * F.col("y")), list("yabcd"), ["g"]
    )
    assert {
        row[1] for row in collect_sorted_rows(matrix.dropna(subset="correlation"))
    } == {"y", "d"}
    top_correlations = top_correlated_columns(matrix, "y", 4, ["g"]).select(
        "g", "column_b", "correlation"
    )
    assert collect_sorted_rows(top_correlations) == [
        (group, "d", pytest.approx(1, abs=1e-9)) for group in (1, 2, None)
    ]


def test_correlation_is_null_when_column_is_constant_on_complete_pairs(spark):
    df = make_df(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (5.0, None)], "a double, b double"
    )
    assert [
        row[3] for row in collect_sorted_rows(correlation_matrix(df, df.columns))
    ] == [1, None, None, 1]


def test_drops_columns_with_fewer_than_two_distinct_values(spark):
    rows = [(0.0, np.nan, None, "x", 1), (-0.0, 2.0, None, None, 2)]
    pruned_df, dropped_columns = drop_constant_columns(
        make_df(spark, rows, "z double, `n.1` double, e int, s string, v int")
    )
    assert (pruned_df.columns, dropped_columns) == (
        ["v"],
        {"z": 0, "n.1": 2, "e": None, "s": "x"},
    )
    assert drop_constant_columns(pruned_df)[1] == {}
