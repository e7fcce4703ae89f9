import shutil

import numpy as np
import pandas as pd
import pytest

from tabulon.plans import cars, cars_sql
from tabulon.sources.outputs import JobOutput
from tabulon.streaming.jobs import stream_car_price_quotes
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    r2,
    report,
    ridge_predictions,
    collect_sorted_rows,
    run_sql,
    to_pandas,
    parse_valid_request,
)


@pytest.fixture(scope="module")
def listings(tables):
    return to_pandas(run_sql(tables, cars_sql.SPLIT_LISTINGS), "car_id")


@pytest.fixture(scope="module")
def data(listings):
    """Return the feature matrix, prices and training mask."""
    x = build_design_matrix(
        listings,
        cars.NUMERIC_COLUMNS,
        cars.PRICING_PROBLEM.categories,
        drop_first=False,
    )
    return x, listings.price.values, (listings.split == "train").values


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("pricing")
    return output_dir, to_pandas(
        cars.car_price_train(spark, tables, str(output_dir)), "car_id"
    )


def weighted_least_squares_predictions(x, target, weights):
    return (
        x
        @ np.linalg.pinv((x.T * weights) @ x, rcond=1e-10)
        @ ((x.T * weights) @ target)
    )


def test_training_selects_best_hyperparameters(trained, data):
    (output_dir, predictions), (x, y, is_train) = trained, data
    best = max(
        report(output_dir, "settings"), key=lambda candidate: candidate["mean_r2"]
    )
    assert set(zip(predictions.depth, predictions.rounds)) == {
        (best["depth"], best["rounds"])
    }
    assert r2(y[~is_train], predictions.prediction[~is_train]) > 0.65
    assert report(output_dir, "r2")["least_squares"]["test"] == pytest.approx(
        r2(y[~is_train], ridge_predictions(x, y, is_train)[~is_train])
    )
    assert report(output_dir, "cleaning")[-1]["rows_after"] == len(y)


def test_batch_and_streaming_quotes(spark, tables, trained, listings, tmp_path):
    model_dir = str(trained[0] / "model")
    quotes_df = cars.car_price_quotes(spark, tables, str(tmp_path), model_dir)
    expected, accepted = [], []
    for request_id, body in collect_sorted_rows(
        run_sql(
            tables,
            "SELECT DISTINCT request_id, body FROM quote_requests WHERE service = 'car'",
        )
    ):
        payload = parse_valid_request(body, cars.REQUEST_FIELDS)
        unknown_field = payload and next(
            (
                name
                for name in cars.TEXT_COLUMNS
                if payload[name] not in listings[name].values
            ),
            None,
        )
        expected.append(
            (
                request_id,
                422 if not payload else 406 if unknown_field else 200,
                unknown_field,
            )
        )
        accepted += [payload] if payload and not unknown_field else []
    assert collect_sorted_rows(quotes_df.drop("prediction")) == expected
    assert spark.read.parquet(str(tmp_path / "rejects")).dropna().count() == len(
        expected
    ) - len(accepted)

    combined = pd.concat([listings, pd.DataFrame(accepted)], ignore_index=True)
    linear_predictions = ridge_predictions(
        build_design_matrix(
            combined, cars.NUMERIC_COLUMNS, cars.PRICING_PROBLEM.categories, False
        ),
        combined.price.values,
        (combined.split == "train").values,
    )
    assert (
        np.corrcoef(
            to_pandas(quotes_df, "request_id").prediction.dropna(),
            linear_predictions[len(listings) :],
        )[0, 1]
        > 0.8
    )
    assert_same_rows(
        stream_car_price_quotes(spark, tables, model_dir=model_dir),
        quotes_df.drop("unknown_field"),
    )


def test_deeper_forests_fit_better_and_overfit_more(spark, tables, tmp_path):
    result = to_pandas(
        cars.car_price_forest_grid(spark, tables, str(tmp_path)), "depth", "trees"
    )
    (best,) = result[result.is_best].itertuples()
    assert (
        best.mean_r2 == result.mean_r2.max()
        and best.depth > 2
        and best.test_r2 > 0.65
        and result.test_r2.count() == 1
    )
    assert (result.mean_fit_r2 - result.mean_r2)[::2].is_monotonic_increasing


def test_penalized_models_converge_to_reference_solutions(spark, tables, data):
    x, y, is_train = data
    x = x[is_train] - x[is_train].mean(axis=0)
    y = y[is_train]
    gram = x.T @ x / len(y)
    xy_covariance = x.T @ y / len(y)
    expected = {}
    for name, l1_penalty, l2_penalty in [("lasso", 1, 0), ("elastic_net", 0.5, 0.5)]:
        w = np.zeros(len(xy_covariance))
        for j in list(range(len(w))) * 500:
            residual_covariance = xy_covariance[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = (
                np.sign(residual_covariance)
                * max(abs(residual_covariance) - l1_penalty, 0)
                / (gram[j, j] + l2_penalty)
            )
        expected[name] = x @ w + y.mean()
    y_pred, scale = y.mean(), y.std()
    for _ in range(200):
        weights = 1.35 / np.maximum(np.abs(y - y_pred) / scale, 1.35)
        scale = np.sqrt(np.mean((weights * (y - y_pred)) ** 2))
        expected["huber"] = y_pred = weighted_least_squares_predictions(
            np.column_stack((x, np.ones(len(y)))), y, weights
        )
    for name, group in to_pandas(
        cars.car_price_penalized(spark, tables), "car_id"
    ).groupby("model"):
        assert np.isfinite(group.prediction).all()
        assert (
            np.quantile(
                np.abs(group.prediction[is_train] / expected.pop(name) - 1), 0.99
            )
            < 0.005
        ), name
    assert not expected


def test_log_linear_models_converge_to_reference_solutions(spark, tables, data):
    x, y, is_train = data
    x = np.column_stack((x[is_train], np.ones(is_train.sum())))
    y = y[is_train]
    variance_powers = {
        "poisson": 1,
        "tweedie": 1.5,
        "gamma": 2,
    }
    for name, group in to_pandas(cars.car_price_glm(spark, tables), "car_id").groupby(
        "model"
    ):
        mean, power = y, variance_powers.pop(name)
        for _ in range(20):
            mean = np.exp(
                weighted_least_squares_predictions(
                    x, np.log(mean) + y / mean - 1, mean ** (2 - power)
                )
            )
        np.testing.assert_allclose(group.prediction[is_train], mean, rtol=1e-3)
        assert group.prediction.between(1, 1000).all()
    assert not variance_powers


def test_stacking_uses_out_of_fold_predictions(spark, tables, data):
    x, y, is_train = data
    result = to_pandas(cars.car_price_stacking(spark, tables), "car_id")
    base_predictions = result[["ridge", "tree", "forest"]].values
    for holdout_indices in [
        *np.array_split(np.flatnonzero(is_train), 5),
        np.flatnonzero(~is_train),
    ]:
        is_fold_train = is_train & ~np.isin(np.arange(len(y)), holdout_indices)
        np.testing.assert_allclose(
            result.ridge[holdout_indices],
            ridge_predictions(x, y, is_fold_train, 1.0)[holdout_indices],
        )
    np.testing.assert_allclose(
        result.stacked, ridge_predictions(base_predictions, y, is_train)
    )
    np.testing.assert_allclose(result.averaged, base_predictions.mean(axis=1))
    scores = [r2(y[~is_train], y_pred) for y_pred in base_predictions[~is_train].T]
    assert (
        min(scores) > 0.3
        and r2(y[~is_train], result.stacked[~is_train]) > max(scores) - 0.02
    )


def test_approximate_neighbours_are_within_distance_tolerance(
    spark, tables, listings, data
):
    x, y, is_train = data
    result = to_pandas(
        cars.car_price_neighbours_approx(spark, tables), "car_id", "neighbour_rank"
    )
    neighbour_indices = np.searchsorted(listings.car_id, result.neighbour_id).reshape(
        -1, 5
    )
    distances = result.distance.values.reshape(-1, 5)
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(x[neighbour_indices] - x[~is_train, None], axis=2),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        result.prediction[::5], y[neighbour_indices].mean(axis=1)
    )
    squared_norms = (x[is_train] ** 2).sum(axis=1)
    kth_squared_distances = [
        np.partition(squared_norms - 2 * batch @ x[is_train].T, 4)[:, 4]
        + (batch**2).sum(axis=1)
        for batch in np.array_split(x[~is_train], 50)
    ]
    assert (
        is_train[neighbour_indices].all()
        and (
            distances[:, 4] ** 2 <= 1.21 * np.concatenate(kth_squared_distances) + 1e-9
        ).all()
    )


def test_price_increases_with_power_and_decreases_with_mileage(spark, tables):
    coefficients = {
        name: value
        for name, value, _ in collect_sorted_rows(
            cars.car_price_coefficients(spark, tables)
        )
    }
    assert coefficients["engine_power"] > 0 > coefficients["mileage"]


def test_job_reuses_previously_trained_model(spark, trained, tmp_path):
    shutil.copytree(trained[0], tmp_path / "training")
    assert cars.load_or_train_predictor(
        JobOutput(spark, "quotes", str(tmp_path)), "no such folder", None
    ).known["fuel"]


def test_stronger_regularization_produces_smaller_trees(
    spark, tables, listings, tmp_path
):
    grids = {"min_leaf": [1, 5], "min_split": [2, 8]}, {
        "min_gain": [0, 5],
        "rounds": [4],
    }
    result = to_pandas(
        cars.tune_tree_regularization(spark, tables, str(tmp_path), *grids)
    )
    leaves = result.set_index(
        ["model", "min_leaf", "min_split", "min_gain"]
    ).mean_leaves
    assert (
        leaves["forest", 1, 2, 0]
        > leaves["forest", 1, 8, 0]
        > leaves["forest", 5, 8, 0]
    )
    assert leaves["boosted", 1, 2, 0] > leaves["boosted", 1, 2, 5]
    assert (result.smallest_leaf >= result.min_leaf).all() and (
        result.mean_fit_r2 > result.mean_r2
    ).all()
    predictions = to_pandas(spark.read.parquet(str(tmp_path / "predictions")))
    assert len(predictions) == 2 * len(listings)
    for name, group in result.groupby("model"):
        test_rows = predictions[
            (predictions.model == name) & (predictions.split == "test")
        ]
        assert (
            list(group.index[group.is_best])
            == list(group.test_r2.dropna().index)
            == [group.mean_r2.idxmax()]
        )
        assert (
            group.test_r2.max()
            == pytest.approx(r2(test_rows.price, test_rows.prediction))
            and group.test_r2.max() > 0.6
        )


def test_adaptive_boosting_predicts_weighted_median_of_trees(spark, tables, tmp_path):
    result = to_pandas(
        cars.car_price_adaptive_boosting(spark, tables, str(tmp_path), rounds=6)
    )
    tree_predictions = np.stack(result.tree_predictions)
    is_train = (result.split == "train").values
    price = result.price.values[is_train]
    sample_weights = np.ones(is_train.sum())
    tree_weights = []
    for y_pred in tree_predictions[is_train].T:
        for leaf_value in np.unique(y_pred):
            assert np.average(
                price[y_pred == leaf_value],
                weights=sample_weights[y_pred == leaf_value],
            ) == pytest.approx(leaf_value)
        loss = abs(price - y_pred) / abs(price - y_pred).max()
        beta = 1 / (1 / np.average(loss, weights=sample_weights) - 1)
        sample_weights = sample_weights * beta ** (1 - loss)
        tree_weights = [*tree_weights, -np.log(beta)]
    is_at_least_median = (
        tree_predictions[:, None, :] <= tree_predictions[:, :, None]
    ) @ np.array(tree_weights) >= sum(tree_weights) / 2
    assert len(tree_weights) == 6 and list(result.prediction) == list(
        np.where(is_at_least_median, tree_predictions, np.inf).min(axis=1)
    )
    scores = {metrics["split"]: metrics["r2"] for metrics in report(tmp_path, "scores")}
    assert r2(result.price[~is_train], tree_predictions[~is_train, 0]) > 0.3
    assert scores["test"] == pytest.approx(
        r2(result.price[~is_train], result.prediction[~is_train])
    )
