"""Job tests that compare results on small synthetic datasets with hand-computed values."""

import math
import zipfile

import pytest
from pyspark.sql.types import DataType

from tabulon.plans import cars, dating, flats, rentals
from tests.support import sample_keys_by_hash, report, collect_sorted_rows, store

RENTAL_SCHEMA = f"""
    rental_id bigint, checkin_type string, rental_state string, {rentals.DELAY} double,
    {rentals.PREVIOUS_RENTAL_ID} bigint, {rentals.GAP} double, car_id bigint
"""


def write_table_from_dicts(data_dir, table_name, rows, schema):
    return store(
        data_dir,
        table_name,
        [
            [row.get(column) for column in DataType.fromDDL(schema).names]
            for row in rows
        ],
        schema,
    )


@pytest.fixture(scope="module")
def survey(tmp_path_factory):
    """Participant 1 has a null first age, 2 has conflicting answers, and 3 has a null gender and a duplicate scorecard."""
    columns = (
        "iid gender is_match decision age match_es income attr fun sinc intel".split()
    )
    scorecards = [
        (1, 0, 1, 1, None, 2.0, "41,250.00", 8.0, 2.0, 7.0, 1.0),
        (1, 0, 1, 0, 20.0, 2.0, "n/a", 2.0, 8.0, 7.0, None),
        (2, 1, 1, 1, 30.0, 0.5, None, 8.0, 2.0, 7.0, 2.0),
        (2, 1, 0, 1, 31.0, 5.0, None, 8.0, 2.0, 7.0, None),
        (3, None, 0, 0, None, None, None, 2.0, 8.0, 7.0, 3.0),
        (3, None, 0, 0, None, None, None, 2.0, 8.0, 7.0, 3.0),
        (4, 0, 1, None, None, None, None, 5.0, None, 7.0, None),
    ]
    rows = [
        dict(zip(columns, card), card_id=i, wave=1, career="café")
        for i, card in enumerate(scorecards)
    ]
    return write_table_from_dicts(
        tmp_path_factory.mktemp("survey"),
        "date_meetings",
        rows[::-1],
        dating.SCORECARD_SCHEMA,
    )


def test_survey_nulls_are_imputed_with_scorecard_medians(spark, survey):
    cleaned_df = dating.dating_survey_clean(spark, survey)
    assert not {"career", "expnum", "attr2_1", "attr3_1", "attr4_1"} & set(
        cleaned_df.columns
    )
    actual = collect_sorted_rows(
        cleaned_df.select("card_id", "age", "match_es", "race", "income")
    )
    assert [actual[i][1:] for i in (0, 1, 6)] == [
        (30, 2, None, 41_250),
        (20, 2, None, None),
        (30, 2, None, None),
    ]


def test_demographics_count_each_participant_once_using_first_answers(spark, survey):
    assert collect_sorted_rows(dating.dating_demographics(spark, survey)) == [
        (0, "age", 20, 1, 2, 25),
        (0, "age", 30, 1, 2, 25),
        (1, "age", 30, 1, 1, 30),
    ]


def test_date_count_rounds_half_to_even(spark, survey):
    assert collect_sorted_rows(dating.dating_pair_stats(spark, survey)) == [
        (7, 4, 4, 2, pytest.approx(300 / 7), 2, 50)
    ]


def test_gaps_between_expected_and_actual_matches(spark, survey):
    assert sorted(
        collect_sorted_rows(dating.dating_expectation_gaps(spark, survey)),
        key=lambda row: (row[0], row[-1]),
    ) == [
        ("all", 2, 0.5, 1, -0.5, 0),
        ("all", 1, 2, 2, 0, 1),
        ("all", 4, 2, 1, 1, 2),
        ("all", 3, 2, 0, 2, 3),
        ("all", 2, 5, 0, 5, 4),
        ("matched", 2, 0.5, 1, -0.5, 0),
        ("matched", 1, 2, 2, 0, 1),
    ]
    assert collect_sorted_rows(dating.dating_expectation_report(spark, survey)) == [
        ("all", 5, 1, 1, 1, 0, 1, 0, 2, 5, 5),
        ("matched", 2, 1, 0, 0, 0, 0, 0, 2, 2, 0),
    ]


def test_correlation_is_null_for_constant_columns(spark, survey):
    cells = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(dating.dating_correlation_matrix(spark, survey))
    }
    assert len(cells) == 14 * 14 and all(
        cells[column, "sinc"][1] is None for column in dating.CORRELATION_COLUMNS
    )
    assert cells["decision", "intel"] == (
        4,
        pytest.approx(1.5 / math.sqrt(2.75)),
    ) and cells["amb", "amb"] == (0, None)


def test_decision_drivers_break_ties_by_name_and_skip_constant_columns(
    spark, survey, tmp_path
):
    assert collect_sorted_rows(
        dating.dating_decision_drivers(spark, survey, str(tmp_path))
    ) == [
        ("all", 1, "attr", 1, 6),
        ("all", 2, "fun", 1, 6),
        ("all", 3, "intel", 0.9, 4),
        ("women", 1, "attr", 1, 2),
        ("women", 2, "fun", 1, 2),
    ]
    null_counts = {
        row["column_name"]: row["null_count"] for row in report(tmp_path, "nulls")
    }
    assert (null_counts["gender"], null_counts["intel"], null_counts["career"]) == (
        2,
        3,
        0,
    )
    correlations_df = spark.read.parquet(str(tmp_path / "correlations"))
    assert (
        correlations_df.count() == 3 * 49
        and correlations_df.where("column_a = column_b AND correlation = 0").count()
        == 3 * 7
    )
    assert any(
        "café".encode("latin-1") in path.read_bytes()
        for path in (tmp_path / "scorecards").glob("*.csv")
    )


@pytest.fixture(scope="module")
def bookings(tmp_path_factory):
    rows = [
        (1, "mobile", "ended", 120.0, None, None),
        (2, "mobile", "ended", 500.0, 1, 120.0),
        (3, "connect", "canceled", 30.0, 1, 60.0),
        (4, "mobile", "ended", None, 2, 0.0),
        (5, "mobile", "ended", 9_000.0, 4, 30.0),
        (6, "mobile", None, 100.0, 5, 0.0),
        (7, None, "ended", 10.0, 6, 90.0),
        (8, "mobile", "ended", -20.0, 99, None),
    ]
    return store(
        tmp_path_factory.mktemp("bookings"),
        "car_rentals",
        [(*row, 1) for row in rows],
        RENTAL_SCHEMA,
    )


def test_delay_analysis_reports_late_returns_and_conflicts(spark, bookings, tmp_path):
    assert collect_sorted_rows(
        rentals.rental_delay_analysis(spark, bookings, str(tmp_path))
    ) == [
        ("connect", 1, 0, 0, None, None, None, 0, 0, 0),
        ("mobile", 5, 4, 3, 75, 2_400, 310, 3, 2, 1),
    ]
    assert report(tmp_path, "cleaning") == {"rows_before": 8, "rows_after": 7}
    handovers_df = spark.read.parquet(str(tmp_path / "handovers")).drop("checkin_type")
    assert collect_sorted_rows(handovers_df) == [
        (1, 2, 120, 120, 0),
        (1, 3, 120, 60, -60),
        (6, 7, 100, 90, -10),
    ]


def test_thresholds_are_exclusive(spark, bookings):
    by_threshold = {
        row[1]: row[2:]
        for row in collect_sorted_rows(
            rentals.rental_threshold_dashboard(spark, bookings)
        )
    }
    assert len(by_threshold) == 49 and [
        by_threshold[threshold][0] for threshold in (90, 100, 120, 490)
    ] == [3, 2, 1, 1]
    assert by_threshold[100][1] == pytest.approx(200 / 3)


def test_rental_reference_check_state_shares_and_cleaning(spark, bookings):
    assert collect_sorted_rows(rentals.rental_reference_check(spark, bookings)) == [
        (7, 6, 4, 2, 1)
    ]
    assert collect_sorted_rows(rentals.rental_state_shares(spark, bookings)) == [
        ("connect", "canceled", 1, 1, 100, "100.00%"),
        ("mobile", "ended", 4, 4, 100, "100.00%"),
    ]
    cleaned_rows = collect_sorted_rows(
        rentals.rental_clean(spark, bookings).select(
            "rental_id", "delay_minutes", "in_range"
        )
    )
    assert cleaned_rows[1:4] == [(2, 500, True), (3, None, False), (5, 9_000, False)]


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    base_row = {
        "date_mutation": "01/02/2022",
        "nature_mutation": "Vente",
        "valeur_fonciere": "300000,50",
        **dict(zip(flats.ADDRESS_PARTS, ["3", "RUE", "A", "75001"])),
        "code_departement": "75",
        "type_local": "Appartement",
        "surface_reelle_bati": "40",
        "nombre_pieces_principales": "2",
    }
    overrides = [
        {},
        {"date_mutation": "02/02/2022"},
        {"valeur_fonciere": "?", "surface_carrez_1": "10,25", "surface_carrez_3": "5"},
        {"code_departement": "2A"},
        {"type_local": "Maison"},
        {"nature_mutation": "vente"},
        {"nombre_pieces_principales": None},
        {"nombre_pieces_principales": "8"},
        {"surface_reelle_bati": "260"},
        {"no_voie": None},
        {"voie": "B"},
        {"voie": "C"},
    ]
    data_dir = tmp_path_factory.mktemp("register")
    schema = ", ".join(f"{column} string" for column in flats.REGISTER_COLUMNS[1:])
    rows = [
        base_row | override | {"line_id": i} for i, override in enumerate(overrides)
    ]
    write_table_from_dicts(
        data_dir, "property_deeds", rows[::-1], f"line_id bigint, {schema}"
    )
    points = [("3 RUE A 75001 PARIS FRANCE", "48.5", "2.25")] * 2 + [
        ("3 RUE B 75001 PARIS FRANCE", None, None)
    ]
    schema = "address string, latitude string, longitude string"
    return store(data_dir, "address_points", [*points, (None, "1", "1")], schema)


def test_property_dataset_build_applies_every_filter_rule(spark, register, tmp_path):
    expected = [
        (0, "Vente", "Appartement", 300_000.5, 2, 40, 48.5, 2.25),
        (2, "Vente", "Appartement", 0, 2, 15.25, 48.5, 2.25),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                flats.property_dataset_build(spark, register, str(tmp_path))
            )
            == expected
        )
    assert [step["rows_after"] for step in report(tmp_path, "funnel")] == [
        11,
        10,
        9,
        8,
        7,
        6,
        5,
        2,
    ]
    assert (
        collect_sorted_rows(
            spark.read.csv(str(tmp_path / "sales"), flats.SALE_SCHEMA, header=True)
        )
        == expected
    )
    assert (
        len(list((tmp_path / "register").glob("*.zip"))) > 1
        and report(tmp_path, "bad_lines") == 0
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(flats.property_geocode_backlog(spark, register))
    ] == [
        ("unresolved", 1, 10),
        ("absent", 1, 11),
    ]

    # These records are deliberately truncated.
    with zipfile.ZipFile(tmp_path / "register" / "damaged.zip", "w") as archive:
        archive.writestr(
            "rows.csv", "|".join(flats.REGISTER_COLUMNS) + "\n12|cut\n12|cut\n"
        )
    assert (
        collect_sorted_rows(
            flats.build_from_archives(
                spark, str(tmp_path / "register"), register, str(tmp_path)
            )
        )
        == expected
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("12|cut", report(tmp_path, "bad_lines"))
    ]


def test_nearest_centroid_predicts_car_type(spark, tmp_path):
    test_keys = sample_keys_by_hash(range(10), 2)
    train_keys = [key for key in range(10) if key not in test_keys]
    rows = [
        (key, "van" if i % 2 else "suv", 100.0 + 100 * (i % 2))
        for i, key in enumerate(train_keys)
    ]
    rows += [(test_keys[0], "van", 150.0), (test_keys[1], "van", 190.0)]
    schema = f"car_id bigint, car_type string, engine_power double, mileage double, {cars.PRICE} double"
    confusion_df = cars.confusion_matrix(
        spark,
        store(tmp_path, "car_listings", [(*row, 1.0, 99.0) for row in rows], schema),
    )
    assert collect_sorted_rows(confusion_df) == [
        ("suv", "suv", 0, 0),
        ("suv", "van", 0, 0),
        ("van", "suv", 1, 2 / 3),
        ("van", "van", 1, 2 / 3),
    ]
