from dataclasses import replace

import numpy as np
import pytest

from tabulon.learning.preparation import (
    ONE_HOT_DROP_FIRST,
    ONE_HOT,
    MINMAX,
    STANDARD,
    fit_preprocessor,
)
from tabulon.learning.problems import Problem
from tabulon.learning.store import load_model, save_model
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id int, `x.1` double, flat double, none double, colour string, shop double"
NUMBERS = ["x.1", "flat", "none"]
CATEGORIES = ["colour", "shop"]
TRAIN_ROWS = [
    (0, 1.0, 0.1, None, "b", 10.0),
    (1, 2.0, 0.1, None, "B", 9.0),
    (2, 6.0, 0.1, None, None, 10.0),
    (3, None, 0.1, None, "z", 2.5),
]
UNSEEN_ROWS = [(4, 11.0, 7.0, 7.0, "new", 1.0), (5, None, None, None, None, None)]


def prepared(spark, config, numeric_cols=NUMBERS, categories=CATEGORIES, **options):
    preprocessor = fit_preprocessor(
        make_df(spark, TRAIN_ROWS, SCHEMA), numeric_cols, categories, config, **options
    )
    return preprocessor, collect_features(spark, preprocessor)


def collect_features(spark, preprocessor):
    vectors = [
        row[1]
        for row in collect_sorted_rows(
            preprocessor.transform(
                make_df(spark, TRAIN_ROWS + UNSEEN_ROWS, SCHEMA)
            ).select("id", "features")
        )
    ]
    return dict(
        zip(
            (feature.name for feature in preprocessor.features),
            np.transpose(vectors).tolist(),
            strict=True,
        )
    )


@pytest.mark.parametrize("fill, value", [("mean", 3.0), ("median", 2.0)])
def test_numeric_features_are_standardized_after_imputation(spark, fill, value):
    _, features = prepared(spark, replace(STANDARD, number_fill=fill), categories=[])
    imputed = np.array([1, 2, 6, value, 11, value])
    assert features["x.1"] == pytest.approx(
        (imputed - imputed[:4].mean()) / imputed[:4].std()
    )
    assert features["flat"] == features["none"] == [0] * 6


def test_null_is_encoded_as_category_in_code_point_order(spark):
    _, features = prepared(spark, STANDARD, [], ["colour"])
    assert list(features) == ["colour_B", "colour_b", "colour_missing", "colour_z"]
    assert features["colour_missing"] == [0, 0, 1, 0, 0, 1] and not any(
        values[4] for values in features.values()
    )


def test_minmax_does_not_clip_and_imputes_categories_with_mode(spark):
    _, features = prepared(spark, MINMAX)
    assert features["x.1"] == pytest.approx([0, 0.2, 1, 0.4, 2, 0.4])
    assert (features["colour_b"], features["shop_10"]) == (
        [1, 0, 0, 0, 0, 0],
        [1, 0, 1, 0, 0, 1],
    )


def test_numeric_categories_sort_by_value(spark):
    assert list(prepared(spark, ONE_HOT_DROP_FIRST, [], ["shop"])[1]) == [
        "shop_9",
        "shop_10",
    ]


@pytest.mark.parametrize("recipe", [STANDARD, MINMAX])
def test_inline_ordinal_encoding_matches_saved_lookup_table(spark, tmp_path, recipe):
    ordinal_config = replace(recipe, code_above=2)
    (_, inline_features), (join_preprocessor, _) = prepared(
        spark, ordinal_config
    ), prepared(spark, ordinal_config, inline_categories=2)
    assert inline_features["colour"] == (
        [1, 0, 2, 3, 4, 2] if recipe is STANDARD else [1, 0, 0, 2, 3, 0]
    )
    save_model(spark, join_preprocessor, str(tmp_path))
    assert not any(encoding.values for encoding in join_preprocessor.categories)
    assert list(
        collect_features(spark, load_model(spark, str(tmp_path))).items()
    ) == list(inline_features.items())


@pytest.mark.parametrize("recipe", [ONE_HOT, MINMAX, STANDARD])
def test_inline_one_hot_encoding_matches_lookup_table(spark, recipe):
    (_, inline_features), (_, joined_features) = prepared(spark, recipe), prepared(
        spark, recipe, inline_categories=2
    )
    assert list(joined_features.items()) == list(inline_features.items())


def test_scaling_statistics_count_duplicates_and_exclude_test_rows(spark):
    rows = [(1.0, 0, "train")] * 3 + [(5.0, 1, "train"), (1000.0, 1, "test")]
    df = make_df(spark, rows, "weight double, y int, part string")
    preprocessor, examples = Problem("y", ["weight"], classes=2).prepare(
        df, STANDARD, split="part"
    )
    assert (
        preprocessor.numbers[0].centre,
        preprocessor.numbers[0].spread,
    ) == pytest.approx((2, np.std([1, 1, 1, 5])))
    assert (examples.stored_rows, examples.sizes) == (3, {0: 3, 1: 2})
