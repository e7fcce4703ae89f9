"""Test profiling, sampling, text and metrics jobs on small synthetic datasets against hand-calculated results."""

import math
from statistics import NormalDist

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulon.plans import cars, conversion, exploration, messages, pickups, rentals
from tests.support import sample_keys_by_hash, collect_sorted_rows


@pytest.fixture
def table(stored_tables, tmp_path):
    """Provide a function that writes rows to a table and returns the data directory. Unlisted columns are null."""

    def write_table(name: str, columns: str, rows) -> str:
        schema = [
            field.with_nullable(True)
            for field in pq.read_schema(stored_tables / f"{name}.parquet")
        ]
        records = [
            dict(zip(columns.split(), row, strict=True)) for row in reversed(list(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            tmp_path / f"{name}.parquet",
        )
        return str(tmp_path)

    return write_table


def numbered(rows):
    return [(i, *row) for i, row in enumerate(rows)]


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_only_last_delay_bin_includes_upper_bound(spark, table):
    ended_rentals = [
        ("mobile", "ended", delay)
        for delay in (-500.1, -500, -450, 0, 499, 500, 500.1, None)
    ]
    rows = numbered(
        [
            *ended_rentals,
            ("mobile", None, 10),
            ("connect", "canceled", 10),
            (None, "ended", 10),
        ]
    )
    data_dir = table(
        "car_rentals", f"rental_id checkin_type rental_state {rentals.DELAY}", rows
    )
    counts = {0: 1, 1: 1, 10: 2, 19: 2}
    expected = [
        ("mobile", i, 50 * i - 500, 50 * i - 450, counts.get(i, 0)) for i in range(20)
    ]
    assert (
        collect_sorted_rows(rentals.rental_delay_histogram(spark, data_dir)) == expected
    )


def test_density_requires_two_distinct_delays(spark, table):
    rows = numbered(
        [
            ("mobile", 10),
            ("mobile", 30),
            ("mobile", 0),
            ("mobile", 501),
            ("connect", 5),
            ("connect", 5),
        ]
    )
    data_dir = table("car_rentals", f"rental_id checkin_type {rentals.DELAY}", rows)
    kernel = NormalDist(0, math.sqrt(200) * 2**-0.2)
    expected = [
        ("mobile", x, kernel.stdev, (kernel.pdf(x - 10) + kernel.pdf(x - 30)) / 2)
        for x in range(0, 501, 5)
    ]
    assert collect_sorted_rows(
        rentals.rental_delay_density(spark, data_dir)
    ) == approx_rows(expected)


def test_value_on_iqr_fence_is_not_an_outlier(spark, table):
    rows = numbered(zip([1, 2, 3, 4, 5, 6, 7, 13, 100], [10, 20, *[None] * 7]))
    data_dir = table("car_listings", "car_id mileage rental_price_per_day", rows)
    assert collect_sorted_rows(exploration.box_stats(spark, data_dir)) == [
        ("engine_power", 0, None, None, None, None, None, 0, 0),
        ("mileage", 9, 3, 5, 7, 1, 13, 0, 1),
        ("rental_price_per_day", 2, 12.5, 15, 17.5, 10, 20, 0, 0),
    ]


def test_pagination_sorts_nulls_last_in_both_directions(spark, table):
    rows = numbered(
        [(None, 1), (50, None), (50, 2), (50, 2), (60, 9), *[(99, 0)] * 100]
    )
    page = exploration.sorted_page(
        spark, table("car_listings", "car_id rental_price_per_day mileage", rows)
    )
    assert collect_sorted_rows(page.select("row_position", "car_id")) == list(
        enumerate([4, 2, 3, 1, 0], 100)
    )


@pytest.mark.parametrize("lines, drawn", [(50, 2), (70, 4)])
def test_sample_size_rounds_half_to_even(spark, table, lines, drawn):
    sample = pickups.pickup_sample(
        spark, table("ride_pickups", "pickup_id", numbered([()] * lines))
    )
    assert collect_sorted_rows(sample.select("draw", "pickup_id")) == list(
        enumerate(sample_keys_by_hash(range(lines), drawn))
    )


def test_messages_are_lemmatized_and_encoded_as_padded_ids(spark, table):
    word_forms = [
        ("cats", "cat", False),
        ("the", "the", True),
        ("was", "be", False),
        ("be", "be", True),
    ]
    table("word_forms", "word lemma is_stop", word_forms)
    rows = [
        (1, "Spam", "The CATS\nwas ½!", None, None),
        (2, "spam", "cats  was", "cat,", "½"),
        (5, "ham", *[None] * 3),
    ]
    data_dir = table("text_messages", "message_id v1 v2 unnamed_2 unnamed_4", rows)
    assert collect_sorted_rows(messages.message_tokens(spark, data_dir)) == [
        (1, "the catswas ½", "catswas ½", 2),
        (2, "cats  was cat  ½", "cat cat ½", 3),
        (5, "", "", 0),
    ]
    vocabulary = [(1, "½", 2, 2), (2, "cat", 2, 1), (3, "catswas", 1, 1)]
    assert (
        collect_sorted_rows(messages.message_vocabulary(spark, data_dir)) == vocabulary
    )
    assert collect_sorted_rows(messages.message_sequences(spark, data_dir)) == [
        (1, 0, 2, [3, 1, 0]),
        (2, 1, 3, [2, 2, 1]),
    ]


def test_messages_are_split_in_file_order_then_downsampled_or_batched(spark, table):
    ids = range(0, 300, 3)
    data_dir = table(
        "text_messages",
        "message_id v1",
        [(key, "ham" if key % 30 else "spam") for key in ids],
    )
    train_ids = [
        *ids[:70:10],
        *sample_keys_by_hash([key for key in ids[:70] if key % 30], 7),
    ]
    expected_downsampled = [(key, "train") for key in sorted(train_ids)] + [
        (key, "validation") for key in ids[70:]
    ]
    assert (
        collect_sorted_rows(
            messages.message_downsample(spark, data_dir).select("message_id", "split")
        )
        == expected_downsampled
    )

    second_batch_ids = sample_keys_by_hash(ids[:70], 70)[64:]
    expected_batches = [
        (
            key,
            int(key % 30 == 0),
            split,
            5 / 9 if key % 30 else 5,
            int(key in second_batch_ids),
        )
        for key, split in zip(ids, ["train"] * 70 + ["validation"] * 15 + ["test"] * 15)
    ]
    assert collect_sorted_rows(
        messages.message_training_batches(spark, data_dir)
    ) == approx_rows(expected_batches)


def test_metrics_with_tied_scores_and_missing_class(spark, table):
    german_visits = [
        ("DE", pages, label)
        for pages, label in [(11, 1), (11, 0), (10, 1), (2, 0), (None, 1), (20, None)]
    ]
    rows = numbered([*german_visits, ("UK", 3, 0), (None, 12, 1)])
    data_dir = table(
        "site_visits", "visit_id country total_pages_visited converted", rows
    )
    assert collect_sorted_rows(
        conversion.classification_metrics(spark, data_dir)
    ) == approx_rows(
        [
            ("all", 2, 1, 1, 2, *[2 / 3] * 3),
            ("country=DE", 1, 1, 1, 1, *[0.5] * 3),
            ("country=UK", 0, 0, 0, 1, 1, 1, 0),
        ]
    )
    assert collect_sorted_rows(
        conversion.ranking_metrics(spark, data_dir)
    ) == approx_rows(
        [
            ("all", "pages", 6, 3, 7.5 / 9, (1 + 2 / 3 + 3 / 4) / 3),
            ("all", "rule", 6, 3, 2 / 3, 4 / 9 + 1 / 6),
            ("country=DE", "pages", 4, 2, 2.5 / 4, 1 / 4 + 1 / 3),
            ("country=DE", "rule", 4, 2, 0.5, 0.5),
            ("country=UK", "pages", 1, 0, None, None),
            ("country=UK", "rule", 1, 0, None, None),
        ]
    )


def test_splits_and_folds_are_stratified_by_class(spark, table):
    rows = numbered([*[(55, 0)] * 12, *[(20, 1)] * 5, (56, 1), (None, 1), (20, None)])
    expected = []
    for ids, test_size, folds in [
        (range(12), 2, "0000111222"),
        (range(12, 17), 1, "0012"),
    ]:
        test_ids = sample_keys_by_hash(ids, test_size)
        expected += [(key, "test", None) for key in test_ids]
        expected += [
            (key, "train", int(fold))
            for key, fold in zip(sorted(set(ids) - set(test_ids)), folds, strict=True)
        ]
    split_df = conversion.split_stratified(
        spark, table("site_visits", "visit_id age converted", rows)
    )
    assert collect_sorted_rows(split_df.drop("converted")) == sorted(expected)


def test_class_counts_include_rows_with_null_features(spark, table):
    rows = numbered(
        [
            ("DE", 20, 0),
            ("DE", 20, 0),
            ("de", 20, 0),
            (None, 20, 0),
            (None, 30, 1),
            ("DE", 56, 1),
        ]
    )
    data_dir = table("site_visits", "visit_id country age converted", rows)
    assert collect_sorted_rows(
        conversion.conversion_feature_distribution(spark, data_dir)
    ) == approx_rows(
        [
            ("age", 0, "20", 4, 1, 4, 80),
            ("age", 1, "30", 1, 1, 1, 20),
            ("country", 0, "DE", 2, 2 / 3, 4, 80),
            ("country", 0, "de", 1, 1 / 3, 4, 80),
        ]
    )


def test_unseen_or_null_make_falls_back_to_global_mean(spark, table):
    prices = [("unseen", 160), ("a", 100), ("a", 120), ("b", 200), (None, 180)]
    rows = [
        (key, 1, 100, *listing)
        for key, listing in zip(
            [*sample_keys_by_hash(range(5), 5), 9], [*prices, ("a", 300)]
        )
    ]
    data_dir = table(
        "car_listings",
        "car_id mileage engine_power model_key rental_price_per_day",
        rows,
    )
    assert collect_sorted_rows(cars.regression_metrics(spark, data_dir)) == approx_rows(
        [
            ("make_mean", "test", 1, 2, 10, None, None),
            ("make_mean", "train", 4, 2, math.sqrt(275), 1 - 11 / 68, 1 - 33 / 68),
            ("mean", "test", 1, 0, 10, None, None),
            ("mean", "train", 4, 0, math.sqrt(1_700), 0, 0),
        ]
    )
