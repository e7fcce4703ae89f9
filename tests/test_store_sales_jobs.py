import numpy as np
import pytest

from tabulon.plans import store_sales, store_sales_sql
from tabulon.plans.store_sales import SALES_PROBLEM
from tests.support import (
    build_design_matrix,
    r2,
    report,
    ridge_predictions,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def data(tables):
    """Return the design matrix, the weekly sales target and the training row mask."""
    sales_pdf = to_pandas(
        run_sql(tables, store_sales_sql.STORE_SALES_PREPARE), "report_id"
    )
    return (
        build_design_matrix(
            sales_pdf, SALES_PROBLEM.numbers, SALES_PROBLEM.categories, True
        ),
        sales_pdf.weekly_sales.values,
        (sales_pdf.split == "train").values,
    )


def cross_validate_ridge(data, num_folds, alpha):
    x, y, train_mask = data
    return [
        r2(
            y[val_idx],
            ridge_predictions(
                x, y, train_mask & ~np.isin(np.arange(len(y)), val_idx), alpha
            )[val_idx],
        )
        for val_idx in np.array_split(np.flatnonzero(train_mask), num_folds)
    ]


def test_forecast_matches_least_squares_fit(spark, tables, data, tmp_path):
    x, y, train_mask = data
    actual = to_pandas(
        store_sales.store_sales_forecast(spark, tables, str(tmp_path)), "report_id"
    )
    np.testing.assert_allclose(
        actual.prediction, ridge_predictions(x, y, train_mask), rtol=1e-9
    )
    for mask in (train_mask, ~train_mask):
        np.testing.assert_allclose(
            actual.split_r2[mask], r2(y[mask], actual.prediction[mask]), rtol=1e-9
        )
    assert report(tmp_path, "constant_features") == ["weekday"]
    assert list(report(tmp_path, "rows_left").values())[-1] == len(y)


def test_coefficients_are_named_and_ranked(spark, tables, data):
    x, y, train_mask = data
    expected = np.linalg.lstsq(
        x[train_mask] - x[train_mask].mean(axis=0), y[train_mask]
    )[0]
    actual = to_pandas(
        store_sales.store_sales_coefficients(spark, tables), "importance_rank"
    )
    feature_names = [
        *SALES_PROBLEM.numbers,
        *(f"store_{store}" for store in range(2, 21)),
        "holiday_flag_1",
    ]
    assert dict(zip(actual.feature, actual.coefficient)) == pytest.approx(
        dict(zip(feature_names, expected))
    )
    assert actual.coefficient.abs().is_monotonic_decreasing


def test_fold_sweep_and_ridge_grid_match_refitted_models(spark, tables, data):
    x, y, train_mask = data
    sweep = to_pandas(store_sales.store_sales_fold_sweep(spark, tables), "folds")
    cv_scores = [
        cross_validate_ridge(data, num_folds, 1.0) for num_folds in range(3, 25)
    ]
    np.testing.assert_allclose(
        sweep[["mean_r2", "std_r2"]],
        [(np.mean(scores), np.std(scores)) for scores in cv_scores],
        rtol=1e-8,
    )
    assert list(sweep.is_best) == list(sweep.mean_r2 == sweep.mean_r2.max())

    grid = to_pandas(
        store_sales.store_sales_ridge_grid(spark, tables), "alpha_hundredths"
    )
    assert set(grid.folds) == set(sweep.folds[sweep.is_best]) and list(
        grid.index[grid.is_best]
    ) == [grid.mean_r2.idxmax()]
    for row in grid.itertuples():
        predictions = ridge_predictions(x, y, train_mask, row.alpha_hundredths / 100)
        mean_cv_r2 = np.mean(
            cross_validate_ridge(data, row.folds, row.alpha_hundredths / 100)
        )
        expected = (
            mean_cv_r2,
            r2(y[train_mask], predictions[train_mask]),
            r2(y[~train_mask], predictions[~train_mask]),
        )
        assert (row.mean_r2, row.train_r2, row.test_r2) == pytest.approx(
            expected, rel=1e-10
        )


def test_randomized_trees_predict_held_out_sales(spark, tables, data):
    _, y, train_mask = data
    predictions = to_pandas(
        store_sales.store_sales_randomized_trees(spark, tables), "report_id"
    ).prediction
    assert (
        r2(y[~train_mask], predictions[~train_mask]) > 0.8
        and predictions.between(y[train_mask].min(), y[train_mask].max()).all()
    )
