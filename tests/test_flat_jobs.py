import numpy as np
import pytest

from tabulon.plans import flats, flats_sql
from tests.support import (
    r2,
    report,
    collect_sorted_rows,
    run_sql,
    to_pandas,
    parse_valid_request,
)


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("valuer")
    return output_dir, to_pandas(
        flats.property_price_train(spark, tables, str(output_dir))
    )


def test_price_model_is_accurate_on_held_out_sales(trained):
    output_dir, predictions = trained
    test_rows = predictions[predictions.split == "test"]
    assert report(output_dir, "r2")["test"] == pytest.approx(
        r2(test_rows.price, test_rows.prediction)
    )
    assert r2(test_rows.price, test_rows.prediction) > 0.6
    assert (abs(test_rows.prediction / test_rows.price - 1))[
        test_rows.price > 0
    ].median() < 0.15


def test_feature_importances_sum_to_one_and_surface_ranks_first(spark, tables, trained):
    ranked = to_pandas(
        flats.property_feature_importance(spark, tables, str(trained[0])),
        "importance_rank",
    )
    importances = dict(zip(ranked.feature, ranked.importance))
    assert (
        sum(importances.values()) == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.feature[0] == "surface" and importances["type_local"] == 0 < min(
        importances["latitude"], importances["longitude"]
    )


def test_valuations_match_brute_force_scan(spark, tables, trained):
    sales = to_pandas(run_sql(tables, flats_sql.PROPERTY_DATASET_BUILD))
    coordinates_by_address = {
        row[0]: row[2:]
        for row in collect_sorted_rows(run_sql(tables, "FROM address_points"))
        if all(row[2:])
    }
    requests = collect_sorted_rows(
        run_sql(
            tables,
            "SELECT DISTINCT request_id, body FROM quote_requests WHERE service = 'flat'",
        )
    )
    valuations = collect_sorted_rows(
        flats.property_valuation(spark, tables, str(trained[0]))
    )
    for (request_id, body), (response_id, outcome, estimate, label, *metrics) in zip(
        requests, valuations, strict=True
    ):
        payload = parse_valid_request(body, flats.REQUEST_FIELDS)
        assert response_id == request_id
        if (
            not payload
            or "PARIS" not in payload["address"].upper()
            or payload["address"] not in coordinates_by_address
        ):
            assert (outcome, {estimate, label, *metrics}) == (
                "not_located" if payload else "invalid",
                {None},
            )
            continue
        offsets = sales[flats.COORDINATE_COLUMNS] - np.array(
            coordinates_by_address[payload["address"]], float
        )
        nearby_sales = sales[(offsets.abs() < (0.005, 0.01)).all(axis=1)]
        nearby_unit_price = nearby_sales.price.mean() / nearby_sales.surface.mean()
        estimated_unit_price = estimate / (payload["surface"] or np.nan)
        deltas = (
            payload["surface"] - nearby_sales.surface.mean(),
            estimate - nearby_sales.price.mean(),
            estimated_unit_price - nearby_unit_price,
        )
        assert (outcome, label) == ("ok", f"{estimate:,} €".replace(",", " "))
        np.testing.assert_allclose(
            np.array(metrics, float),
            [len(nearby_sales), nearby_unit_price, *deltas],
            atol=1e-6,
        )


def test_valuation_of_inline_records_and_nearby_sales_count(spark, tables, trained):
    (address,) = collect_sorted_rows(
        run_sql(
            tables,
            "SELECT min(address) FROM address_points WHERE latitude > '48.8' AND longitude > '2'",
        )
    )[0]
    house = {
        "nature_mutation": "Vente",
        "type_local": "Maison",
        "address": address,
        "rooms": 4,
        "surface": 90,
    }
    large_house_row, small_house_row, invalid_row = collect_sorted_rows(
        flats.property_valuation(
            spark, tables, str(trained[0]), [house, house | {"surface": 20}, {}]
        )
    )
    assert large_house_row[2] > small_house_row[2] > 0 and invalid_row[1] == "invalid"
    assert flats.sales_near(spark, tables, [address]).count() == large_house_row[4]
