import datetime as dt
import html
import json
import re

import pytest

from tabulon.plans import travel
from tabulon.streaming.jobs import FETCH_SCHEMA
from tests.support import (
    assert_same_rows,
    report,
    collect_sorted_rows,
    run_sql,
    store,
    to_pandas,
)


def make_hotel_card_html(title, score=None, text="Calm", link="h"):
    score_html = f'<div class="card-score">{score}</div>' if score else ""
    body_html = (
        f'<div class="card-body"><div class="card-text">{text}</div></div>'
        if text is not None
        else ""
    )
    return f'<a class="card-link" href="{link}?x=1"><div class="card-title">{title}</div></a>{body_html}{score_html}'


def forecast(*readings):
    return json.dumps(
        {
            "list": [
                {
                    "dt_txt": f"2023-02-06 {hour}:00:00",
                    "pop": pop,
                    "main": {"feels_like": feels_like},
                }
                for hour, pop, feels_like in readings
            ]
        }
    )


@pytest.fixture(scope="module")
def fetches(tmp_path_factory):
    """Write synthetic responses, some deliberately invalid, and return the data directory. Later rows are newer."""
    geocode_body = json.dumps(
        [{"display_name": 'A, "the" town', "lat": "1.5", "lon": "2.5"}, {}, 7]
    )
    responses = [
        *(("geocode", place, "", 200, geocode_body) for place in "ABCDE"),
        ("geocode", "A", "", 503, "busy"),
        ("geocode", "E", "", 200, geocode_body[:-1]),
        ("forecast", "A", "", 200, forecast((12, 0.29, -4.7), (15, 1, 30))),
        (
            "forecast",
            "B",
            "",
            200,
            forecast((12, 0.1, 0.1), (12, 0.15, 0.7), (12, None, 2.2)),
        ),
        ("forecast", "C", "", 200, forecast((15, 0, 0))),
        ("forecast", "D", "", 200, forecast((12, 0, 0))),
        ("forecast", "D", "", 200, forecast((12, 0, 0))[:-1]),
        (
            "search",
            "A",
            "a",
            200,
            make_hotel_card_html(' One,\r\n"1" ', "10", "")
            + make_hotel_card_html("Two", "9,5")
            + make_hotel_card_html("Three", link="lost"),
        ),
        ("search", "B", "b", 200, make_hotel_card_html("One", "good")),
        (
            "search",
            "C",
            "c",
            200,
            make_hotel_card_html("One", "8") + make_hotel_card_html("Two", text=None),
        ),
        ("search", "D", "d", 200, make_hotel_card_html("Unscored")),
        ("search", "E", "e", 200, None),
        ("hotel", "A", "h", 200, '<a id="hotel_address" data-latlng="0,0">'),
        (
            "hotel",
            "B",
            "h",
            200,
            '<a id="hotel_address" data-latlng="3,4"><a id="hotel_address" data-latlng="0,0">',
        ),
        ("hotel", "A", "lost", 200, '<a id="hotel_address" data-latlng="3,">'),
    ]
    rows = [
        (i, *response[:3], dt.datetime(2023, 2, 6), *response[3:])
        for i, response in enumerate(responses)
    ]
    return store(
        tmp_path_factory.mktemp("fetches"), "travel_fetches", rows, FETCH_SCHEMA
    )


def test_weather_means_are_exact_and_rejections_include_reason(
    spark, fetches, tmp_path
):
    weather = travel.destination_weather_etl(spark, fetches, str(tmp_path))
    assert [row[:4] for row in collect_sorted_rows(weather)] == [
        (0, "A", 28, -4),
        (1, "B", 12, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected_places"))
    ) == [
        ("C", "forecast no_noon_reading"),
        ("D", "forecast malformed"),
        ("E", "geocode malformed"),
    ]
    travel.forecast_readings(spark, fetches, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("place")
    ) == [("D",)]


def test_malformed_pages_are_rejected(spark, fetches, tmp_path):
    rejected_rows = collect_sorted_rows(
        travel.hotel_search_records(spark, fetches).where("rejected")
    )
    assert rejected_rows == [
        (place, -1, True, None, None, None, None) for place in "BCDE"
    ]
    hotels = travel.hotel_catalog_etl(spark, fetches, str(tmp_path))
    assert collect_sorted_rows(hotels.select("id", "score", "url", "lat")) == [
        (0, 10.0, "h", 3.0),
        (1, 9.5, "h", 3.0),
        (2, 0.0, "lost", None),
    ]
    assert list(
        to_pandas(spark.read.parquet(str(tmp_path / "rejected_pages")), "url").url
    ) == [*"bcde", "lost"]


def test_hotel_map_markers(spark, fetches):
    markers = travel.hotel_map_markers(spark, fetches).select(
        "hotel_rank", "colour", "tooltip"
    )
    assert collect_sorted_rows(markers) == [
        (1, "darkred", ' One,\r\n"1"  - 10.0 / 10'),
        (2, "lightred", "Two - 9.5 / 10"),
    ]


def test_warehouse_load_is_idempotent_and_preserves_text(spark, fetches, tmp_path):
    first_load = travel.travel_warehouse_load(spark, fetches, str(tmp_path)).toArrow()
    assert_same_rows(
        travel.travel_warehouse_load(spark, fetches, str(tmp_path)), first_load
    )
    assert collect_sorted_rows(first_load)[0] == (
        0,
        "A",
        28,
        -4,
        'A, "the" town',
        1.5,
        2.5,
        ' One,\r\n"1" ',
        10.0,
        "",
        "h",
    )
    assert report(tmp_path, "loaded_rows") == {"locations_weather": 2, "hotels": 3}


def test_parsed_search_pages_match_regex_reference(spark, tables):
    pages = run_sql(
        tables,
        """SELECT DISTINCT ON (place) place, coalesce(body, '') FROM travel_fetches
           WHERE kind = 'search' AND http_status = 200 ORDER BY fetched_at DESC, fetch_id DESC""",
    )
    expected = []
    for place, body in collect_sorted_rows(pages):
        body = re.sub(
            r'<script>.*?</script>|<!--.*?-->|<div class="promo">.*?</div>', "", body
        )
        titles, scores, texts = (
            [
                html.unescape(re.sub("<.*?>", "", inner_html))
                for inner_html in re.findall(f'card-{name}">(.*?)</div>', body, re.S)
            ]
            for name in ("title", "score", "text")
        )
        urls = re.findall("""href=["']([^?"']*)""", body)
        if 0 < len(scores) <= len(titles) == len(urls) == len(texts) and all(
            score[0].isdigit() for score in scores
        ):
            parsed_scores = [float(score.replace(",", ".")) for score in scores] + [
                0.0
            ] * len(titles)
            expected += [
                (place, i, False, *hotel)
                for i, hotel in enumerate(zip(titles, parsed_scores, urls, texts))
            ]
        else:
            expected.append((place, -1, True, None, None, None, None))
    assert collect_sorted_rows(travel.hotel_search_records(spark, tables)) == expected
