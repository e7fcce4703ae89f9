"""ETL jobs that extract noon weather and hotels per destination from stored HTTP responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import with_pushdown_barrier, first_match
from tabulon.functions.documents import parse_document
from tabulon.functions.html import Selector, select_html
from tabulon.functions.numbers import (
    divide_half_even,
    divide_truncated,
    format_amount,
    parse_number,
    truncate,
)
from tabulon.functions.strings import fill_url, parse_position, without_query
from tabulon.operators.ordering import (
    desc_nulls_last,
    latest_per_key,
    top_per_group,
    with_row_index,
)
from tabulon.runtime import map_concurrently, materialize, run_concurrently, spread
from tabulon.sources.delimited import read_csv
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import read_table
from tabulon.sources.warehouse import CatalogWarehouse, Warehouse, overwrite_and_verify

GEOCODER_URL = "https://geo.example/?q=%s&format=json"
CANDIDATE_SCHEMA = "display_name string, lat string, lon string"
FORECAST_SCHEMA = "list array<struct<dt_txt string, pop double, main struct<feels_like double>, rain struct<`3h` double>>>"
NOON = "12:00:00"

SEARCH_PAGE_SELECTORS = {
    "titles": Selector("div", "card-title"),
    "scores": Selector("div", "card-score"),
    "urls": Selector("a", "card-link", attribute="href"),
    "descriptions": Selector(
        "div", "card-text", first_child_of=Selector("div", "card-body")
    ),
}
HOTEL_PAGE_SELECTORS = {
    "positions": Selector("a", element_id="hotel_address", attribute="data-latlng")
}

# Marker colours in order of precedence: perfect score, score above a tier threshold, default.
TOP_SCORE, TOP_COLOUR = 10.0, "darkred"
COLOUR_TIERS = ((9.5, "red"), (9.0, "lightred"))
DEFAULT_COLOUR = "orange"

STAGED_SCHEMAS = {
    "locations_weather": """
        id bigint, place string, pop int, perceived_temperature int, display_name string, lat double, lon double
    """,
    "hotels": """
        id bigint, place string, list_position int, title string, score double, description string, url string,
        lat double, lon double
    """,
}
HOTELS_WITH_WEATHER = """
    SELECT h.id AS hotel_id, h.place, w.pop, w.perceived_temperature, w.display_name, w.lat, w.lon,
           h.title, h.score, h.description, h.url
    FROM {hotels} h JOIN {locations_weather} w ON w.place = h.place
"""


def filter_successful_fetches(fetches: DataFrame, kind: str) -> DataFrame:
    """Return the responses of the given kind with HTTP status 200."""
    return fetches.where((F.col("kind") == kind) & (F.col("http_status") == 200))


def latest(fetches: DataFrame, kind: str, per: str = "place") -> DataFrame:
    """Return the latest successful response per key. Deduplicating first avoids parsing older responses."""
    return latest_per_key(
        filter_successful_fetches(fetches, kind), [per], ["fetched_at", "fetch_id"]
    )


def parse_forecasts(fetches: DataFrame) -> DataFrame:
    """Parse each response body into a ``forecast`` column, which is null if the body is malformed."""
    return fetches.withColumn(
        "forecast", with_pushdown_barrier(parse_document("body", FORECAST_SCHEMA))
    )


def filter_malformed_forecasts(parsed: DataFrame) -> DataFrame:
    """Return the fetches whose body could not be parsed, for quarantine."""
    reason = F.when(F.isnull("body"), "no body").otherwise("not a complete JSON object")
    return parsed.where("forecast IS NULL").select(
        "fetch_id", "place", reason.alias("reason"), "body"
    )


def readings(parsed: DataFrame) -> DataFrame:
    """Explode parsed forecasts into one row per fetch and three-hourly reading."""
    return parsed.select(
        "*", F.posexplode("forecast.list").alias("list_position", "reading")
    ).selectExpr(
        "fetch_id",
        "list_position",
        "place",
        "fetched_at",
        "reading.dt_txt",
        "reading.pop",
        "reading.main.feels_like",
        "reading.rain.`3h` AS rain_3h",
    )


def parse_geocode_results(fetches: DataFrame) -> DataFrame:
    """Return each place with its geocoding ``outcome`` and, on success, its first candidate."""
    candidates = F.col("found")
    first_candidate = F.col("first")
    lat = parse_number(first_candidate["lat"])
    lon = parse_number(first_candidate["lon"])
    has_coordinates = lat.isNotNull() & lon.isNotNull()
    fields = {
        "candidates": F.size(candidates),
        "display_name": first_candidate["display_name"],
        "lat": lat,
        "lon": lon,
    }
    geocoded = (
        latest(fetches, "geocode")
        .select(
            "place",
            with_pushdown_barrier(parse_document("body", "array<string>")).alias(
                "found"
            ),
        )
        .withColumn("first", parse_document(F.get(candidates, 0), CANDIDATE_SCHEMA))
        .select(
            "place",
            first_match(
                [(has_coordinates, "ok"), (F.size(candidates) == 0, "no_candidate")],
                "malformed",
            ).alias("outcome"),
            *(
                F.when(has_coordinates, value).alias(name)
                for name, value in fields.items()
            ),
        )
    )
    return (
        fetches.select("place")
        .distinct()
        .join(geocoded, "place", "left")
        .fillna({"outcome": "not_fetched"})
    )


def parse_search_pages(fetches: DataFrame) -> DataFrame:
    """Parse each place's latest search page into four arrays, with a ``reason`` if validation fails."""
    parsed = latest(fetches, "search").select(
        "place", "url", select_html("body", SEARCH_PAGE_SELECTORS).alias("page")
    )
    pages = parsed.select("place", "url", "page.*").withColumns(
        {
            "scores": F.transform(
                "scores", lambda score: parse_number(score, decimal=",")
            ),
            "urls": F.transform(F.array_compact("urls"), without_query),
        }
    )
    num_titles, num_scores, num_urls, num_descriptions = (
        F.size(name) for name in SEARCH_PAGE_SELECTORS
    )
    rejection_rules = [
        (
            F.least(num_titles, num_scores, num_urls, num_descriptions) == 0,
            "a list is empty",
        ),
        (F.exists("scores", F.isnull), "a score is not a number"),
        (num_scores > num_titles, "more scores than titles"),
        (
            (num_urls != num_titles) | (num_descriptions != num_titles),
            "links or descriptions do not pair with titles",
        ),
    ]
    return pages.withColumn("reason", first_match(rejection_rules))


def explode_hotel_listings(pages: DataFrame) -> DataFrame:
    """Return one row per hotel on accepted pages and one placeholder row per rejected page.

    Hotels without a score default to 0.
    """
    is_accepted = F.isnull("reason")
    index = F.col("at")
    return pages.select(
        "*",
        F.posexplode_outer(F.when(is_accepted, F.col("titles"))).alias("at", "title"),
    ).select(
        "place",
        F.coalesce(index, F.lit(-1)).alias("list_position"),
        (~is_accepted).alias("rejected"),
        "title",
        F.when(is_accepted, F.coalesce(F.get("scores", index), F.lit(0.0))).alias(
            "score"
        ),
        F.get("urls", index).alias("url"),
        F.get("descriptions", index).alias("description"),
    )


def destination_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's first geocoder candidate or failure reason, plus the request URL for retries."""
    return parse_geocode_results(_read_fetches(spark, data_dir)).withColumn(
        "request_url", fill_url(GEOCODER_URL, "place")
    )


def forecast_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all stored forecasts into one typed row per reading. Malformed bodies are written to ``quarantine``."""
    parsed = parse_forecasts(
        spread(filter_successful_fetches(_read_fetches(spark, data_dir), "forecast"))
    )
    materialized = materialize(
        parsed.withColumn("body", F.when(F.isnull("forecast"), F.col("body")))
    )
    JobOutput(spark, "forecast_readings", output_dir).table(
        "quarantine", filter_malformed_forecasts(materialized)
    )
    return readings(materialized).drop("fetched_at")


def destination_weather_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each destination's coordinates and its mean rain probability and perceived temperature at noon.

    Writes ``locations_weather`` as CSV and ``rejected_places`` with rejection reasons. The rain probability is
    rounded to two decimal places, multiplied by 100 as a double and truncated, so 0.29 is written as 28.
    """
    output = JobOutput(spark, "destination_weather_etl", output_dir)
    fetches = _read_fetches(spark, data_dir)

    def sum_as_decimal(name: str) -> Column:
        return F.sum(F.col(name).try_cast("decimal(24,17)"))

    noon_readings = F.filter(
        "forecast.list", lambda reading: reading["dt_txt"].contains(NOON)
    )
    rain_prob = (
        divide_half_even(sum_as_decimal("noon.pop") * 100, F.count("noon.pop")) / 100
    )
    feels_like = divide_truncated(
        sum_as_decimal("noon.main.feels_like"), F.count("noon.main.feels_like")
    )
    weather = (
        parse_forecasts(latest(fetches, "forecast"))
        .select(
            "place",
            F.isnull("forecast").alias("is_malformed"),
            F.explode_outer(noon_readings).alias("noon"),
        )
        .groupBy("place", "is_malformed")
        .agg(
            truncate(rain_prob * 100).cast("int").alias("pop"),
            feels_like.cast("int").alias("perceived_temperature"),
        )
    )
    rejection_rules = [
        (F.col("outcome") != "ok", F.concat(F.lit("geocode "), "outcome")),
        (F.isnull("is_malformed"), "forecast not_fetched"),
        (F.col("is_malformed"), "forecast malformed"),
        (
            F.isnull("pop") | F.isnull("perceived_temperature"),
            "forecast no_noon_reading",
        ),
    ]
    places = materialize(
        parse_geocode_results(fetches)
        .join(weather, "place", "left")
        .withColumn("reason", first_match(rejection_rules))
    )

    def publish() -> DataFrame:
        indexed = with_row_index(places.where("reason IS NULL"), ["place"], "id")
        published = indexed.select(
            "id", "place", "pop", "perceived_temperature", "display_name", "lat", "lon"
        )
        output.csv("locations_weather", published)
        return published

    rejected = places.select("place", "reason").dropna()
    return run_concurrently(
        spark, publish, lambda: output.table("rejected_places", rejected)
    )[0]


def hotel_search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hotels from each destination's latest search page, flagging invalid pages as rejected."""
    return explode_hotel_listings(
        materialize(parse_search_pages(_read_fetches(spark, data_dir)))
    )


def hotel_catalog_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hotel catalog with scores, URLs and coordinates.

    Writes ``hotels`` as CSV and ``rejected_pages`` with rejection reasons.
    """
    output = JobOutput(spark, "hotel_catalog_etl", output_dir)
    hotels, rejected = _join_hotel_coordinates(_read_fetches(spark, data_dir))

    def publish() -> DataFrame:
        published = with_row_index(hotels, ["place", "list_position"], "id").select(
            "id", *hotels.columns
        )
        output.csv("hotels", published)
        return published

    return run_concurrently(
        spark, publish, lambda: output.table("rejected_pages", rejected)
    )[0]


def hotel_map_markers(
    spark: SparkSession,
    data_dir: str,
    per_place: int = 25,
    tiers: Sequence[tuple[float, str]] = COLOUR_TIERS,
) -> DataFrame:
    """Return each destination's top-rated hotels that have coordinates, with map marker colours and tooltips."""
    hotels, _ = _join_hotel_coordinates(_read_fetches(spark, data_dir))
    score = F.col("score")
    colour_rules = [
        (score == TOP_SCORE, TOP_COLOUR),
        *((score > threshold, colour) for threshold, colour in tiers),
    ]
    top_hotels = top_per_group(
        hotels.dropna(subset="lat"),
        ["place"],
        [desc_nulls_last("score"), "list_position"],
        per_place,
        "hotel_rank",
    )
    return top_hotels.select(
        "place",
        "hotel_rank",
        "url",
        "score",
        "lat",
        "lon",
        first_match(colour_rules, DEFAULT_COLOUR).alias("colour"),
        F.concat(
            "title", F.lit(" - "), format_amount(score, " / 10", digits=1, thousands="")
        ).alias("tooltip"),
    )


def load_staged_tables(warehouse: Warehouse, staging_dir: str) -> DataFrame:
    """Overwrite the warehouse's weather and hotel tables with the staged files, then join them in SQL."""
    staging = JobOutput(warehouse.spark, "travel_warehouse_load", staging_dir)

    def load(table: str) -> int:
        return overwrite_and_verify(
            warehouse,
            table,
            read_csv(warehouse.spark, staging.path(table), STAGED_SCHEMAS[table]),
        )

    staging.report(
        "loaded_rows",
        dict(
            zip(STAGED_SCHEMAS, map_concurrently(warehouse.spark, load, STAGED_SCHEMAS))
        ),
    )
    return warehouse.query(
        HOTELS_WITH_WEATHER.format(
            **{name: warehouse.table_name(name) for name in STAGED_SCHEMAS}
        )
    )


def travel_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
    database: str = "travel",
) -> DataFrame:
    """Stage the weather and hotel files, load them into the catalog, and list hotels with their weather."""
    staging = JobOutput(spark, "travel_warehouse_load", staging_dir)
    map_concurrently(
        spark,
        lambda job: job(spark, data_dir, staging.folder),
        [destination_weather_etl, hotel_catalog_etl],
    )
    return load_staged_tables(
        CatalogWarehouse(spark, database, warehouse_dir or staging.path("warehouse")),
        staging.folder,
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "travel_fetches")


def _join_hotel_coordinates(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join hotel listings to the coordinates on their detail pages. Return the hotels and the rejected pages."""
    raw_latlng = F.get(select_html("body", HOTEL_PAGE_SELECTORS)["positions"], 0)
    hotel_pages = latest(fetches, "hotel", per="url").select(
        "url", raw_latlng.alias("written")
    )
    search_pages, coordinates = run_concurrently(
        fetches.sparkSession,
        lambda: materialize(parse_search_pages(fetches)),
        lambda: materialize(
            hotel_pages.select("url", parse_position("written").alias("position"))
        ),
    )
    hotels = explode_hotel_listings(search_pages.where("reason IS NULL")).join(
        coordinates, "url", "left"
    )
    rejected_searches = search_pages.selectExpr(
        "'search' AS kind", "url", "reason"
    ).dropna()
    missing_coordinates = coordinates.where("position IS NULL").selectExpr(
        "'hotel' AS kind", "url", "'no position' AS reason"
    )
    catalog = hotels.select(
        "place", "list_position", "title", "score", "description", "url", "position.*"
    )
    return catalog, rejected_searches.unionByName(missing_coordinates)
