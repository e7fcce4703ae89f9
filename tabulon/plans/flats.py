"""Flat sales in Paris: a cleaned dataset from the property register, and valuations compared with nearby sales."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import first_match
from tabulon.functions.numbers import (
    finite_or_null,
    format_amount,
    parse_number,
    sum_with_fallback,
)
from tabulon.functions.strings import concat_fields
from tabulon.learning.preparation import ORDINAL, MINMAX, fit_preprocessor
from tabulon.learning.problems import Problem, TableModel
from tabulon.learning.store import load_model, save_model
from tabulon.learning.trees import BoostedTrees
from tabulon.operators.boxes import Box, box_join, box_sums
from tabulon.operators.cleaning import (
    build_funnel_report,
    passes_all,
    funnel_count_aggregates,
)
from tabulon.operators.joins import lookup_join, geocode_places
from tabulon.operators.neighbours import mean_label, nearest_neighbours
from tabulon.operators.requests import validate_requests
from tabulon.operators.sampling import split_random
from tabulon.runtime import materialize, run_concurrently, spread
from tabulon.sources.archives import (
    CORRUPT_RECORD_COLUMN,
    read_zipped_csv,
    write_zipped_csv,
)
from tabulon.sources.delimited import Dialect, read_csv
from tabulon.sources.outputs import JobOutput
from tabulon.sources.tables import literal_table, read_table

LOT_AREAS = [f"surface_carrez_{lot}" for lot in range(1, 6)]
ADDRESS_PARTS = ["no_voie", "type_de_voie", "voie", "code_postal"]
REGISTER_COLUMNS = [
    "line_id",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    *ADDRESS_PARTS,
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    "surface_terrain",
    "nombre_pieces_principales",
    *LOT_AREAS,
]
REGISTER_DIALECT = Dialect(separator="|")

# Values the register uses for the town, its department, the flat property type, and the two standard sale types.
TOWN = "PARIS"
COUNTRY = "FRANCE"
DEPARTMENT = "75"
FLAT = "Appartement"
SALE_KINDS = ["Vente", "Vente en l'état futur d'achèvement"]

# Flats outside these size limits are too rare to train on.
ROOM_COUNTS = range(1, 8)
SURFACE_LIMIT = 260

COORDINATE_COLUMNS = ["latitude", "longitude"]
SALE_COLUMNS = [
    "line_id",
    "nature_mutation",
    "type_local",
    "price",
    "rooms",
    "surface",
    *COORDINATE_COLUMNS,
]
SALE_SCHEMA = """
    line_id bigint, nature_mutation string, type_local string, price double, rooms int, surface double,
    latitude double, longitude double
"""
REQUEST_FIELDS = {
    "nature_mutation": "string",
    "type_local": "string",
    "address": "string",
    "rooms": "double",
    "surface": "double",
}

VALUATION_PROBLEM = Problem(
    "price",
    ["rooms", "surface", *COORDINATE_COLUMNS],
    ["nature_mutation", "type_local"],
)
VALUATION_LEARNER = BoostedTrees(depth=4, rounds=12, step=0.25, min_leaf=10, bins=128)
NEIGHBOURHOOD = Box("latitude", "longitude", 0.005, 0.01)
TEST_SHARE = 0.2


def flat_sale_rules() -> dict[str, Column]:
    """Return the named predicates that identify a register row as a Paris flat sale."""
    return {
        "department": F.col("code_departement") == DEPARTMENT,
        "flat": F.col("type_local") == FLAT,
        "sale": F.col("nature_mutation").isin(SALE_KINDS),
    }


def size_rules() -> dict[str, Column]:
    """Return the named predicates that exclude outliers by room count and surface area."""
    return {
        "has_rooms": F.col("rooms") >= ROOM_COUNTS.start,
        "few_rooms": F.col("rooms") < ROOM_COUNTS.stop,
        "surface": F.col("surface") < SURFACE_LIMIT,
    }


def sale_fields() -> dict[str, Column]:
    """Return expressions that parse the sale fields of a register row. Missing or invalid numbers default to 0."""

    def parse_or_zero(name: str) -> Column:
        return parse_number(name, decimal=",", default=0)

    return {
        "nature_mutation": F.col("nature_mutation"),
        "type_local": F.col("type_local"),
        "price": parse_or_zero("valeur_fonciere"),
        "rooms": F.coalesce(
            parse_or_zero("nombre_pieces_principales").try_cast("int"), F.lit(0)
        ),
        "surface": sum_with_fallback(
            [parse_or_zero(lot) for lot in LOT_AREAS],
            parse_or_zero("surface_reelle_bati"),
        ),
        "address": concat_fields([*ADDRESS_PARTS, F.lit(f"{TOWN} {COUNTRY}")]),
    }


def extract_valid_sales(deeds: DataFrame) -> DataFrame:
    """Return flat sales within the size limits. Deduplication ignores the date and keeps the lowest ``line_id``."""
    fields = (value.alias(name) for name, value in sale_fields().items())
    deduplicated = (
        deeds.where(passes_all(flat_sale_rules()))
        .groupBy(*fields)
        .agg(F.min("line_id").alias("line_id"))
    )
    return deduplicated.where(passes_all(size_rules()))


def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cached geocoding results, replacing non-numeric and non-finite coordinates with null."""
    coordinates = (
        finite_or_null(parse_number(name)).alias(name) for name in COORDINATE_COLUMNS
    )
    return read_table(spark, data_dir, "address_points").select("address", *coordinates)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset of valid, geocoded flat sales from the stored register."""
    valid_sales = extract_valid_sales(_read_deeds(spark, data_dir))
    geocoded = lookup_join(
        valid_sales,
        read_gazetteer(spark, data_dir).dropna(),
        "address",
        drop_unresolved=True,
    )
    return materialize(geocoded.select(SALE_COLUMNS))


def validate_deeds(
    deeds: DataFrame, gazetteer: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and geocode sales in a single scan of the register, with source row counts in ``lines``.

    Rows that are not flat sales are pre-aggregated to a count per failed rule before the shuffle.
    ``extra_keys`` lists additional columns to group by.
    """
    rule_flags = {f"is_{name}": rule for name, rule in flat_sale_rules().items()}
    is_sale = passes_all(rule_flags)
    keys = rule_flags | {
        name: F.when(is_sale, value) for name, value in sale_fields().items()
    }
    grouped = deeds.groupBy(
        *extra_keys, *(value.alias(name) for name, value in keys.items())
    )
    deduplicated = grouped.agg(
        F.min(F.col("line_id").cast("bigint")).alias("line_id"),
        F.count("*").alias("lines"),
    )
    return materialize(lookup_join(deduplicated, gazetteer.dropna(), "address"))


def sales_with_funnel(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sales dataset and the row counts before and after each rule, given ``validate_deeds`` output."""
    pre_dedup_rules = {name: F.col(f"is_{name}") for name in flat_sale_rules()}
    post_dedup_rules = {
        "repeats": passes_all(pre_dedup_rules),
        **size_rules(),
        "located": F.isnotnull("latitude"),
    }
    counts = [
        *funnel_count_aggregates(pre_dedup_rules, F.col("lines")),
        *funnel_count_aggregates(post_dedup_rules)[1:],
    ]
    funnel = build_funnel_report(
        validated.agg(F.array(*counts).alias("counts")),
        [*pre_dedup_rules, *post_dedup_rules],
    )
    return validated.where(passes_all(post_dedup_rules)).select(SALE_COLUMNS), funnel


def build_from_archives(
    spark: SparkSession, input_dir: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dataset from the zipped register files in ``input_dir`` and ``address_points`` in ``data_dir``.

    Writes ``sales`` as CSV and reports the row count after each rule. Records with the wrong number of fields
    are written to the ``quarantine`` table and counted in the ``bad_lines`` report.
    """
    output = JobOutput(spark, "property_dataset_build", output_dir)
    deeds = read_zipped_csv(spark, input_dir, REGISTER_COLUMNS, REGISTER_DIALECT)
    validated = validate_deeds(
        deeds, read_gazetteer(spark, data_dir), [CORRUPT_RECORD_COLUMN]
    )
    sales, funnel = sales_with_funnel(validated.where(F.isnull(CORRUPT_RECORD_COLUMN)))
    corrupt_records = validated.dropna(subset=CORRUPT_RECORD_COLUMN).select(
        CORRUPT_RECORD_COLUMN, "lines"
    )
    run_concurrently(
        spark,
        lambda: output.report("funnel", funnel),
        lambda: output.csv("sales", sales),
        lambda: output.table("quarantine", corrupt_records),
        lambda: output.report(
            "bad_lines", corrupt_records.agg(F.sum("lines")).first()[0] or 0
        ),
    )
    return sales


def property_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored register as zip archives, then build the cleaned, geocoded sales dataset from them."""
    output = JobOutput(spark, "property_dataset_build", output_dir)
    write_zipped_csv(
        _read_deeds(spark, data_dir),
        output.claim("register"),
        REGISTER_DIALECT.separator,
        "overwrite",
    )
    return build_from_archives(spark, output.path("register"), data_dir, output.folder)


def property_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the register rows removed by each cleaning rule."""
    return sales_with_funnel(
        validate_deeds(_read_deeds(spark, data_dir), read_gazetteer(spark, data_dir))
    )[1]


def property_geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale addresses that still lack coordinates, deduplicated so that each is geocoded only once."""
    sales = extract_valid_sales(_read_deeds(spark, data_dir)).dropna(subset="address")
    addresses = sales.groupBy("address").agg(
        F.count("*").alias("deeds"), F.min("line_id").alias("first_line_id")
    )
    gazetteer = read_gazetteer(spark, data_dir).withColumn(
        "reason", F.lit("unresolved")
    )
    backlog = lookup_join(addresses, gazetteer, "address").where(
        "latitude IS NULL OR longitude IS NULL"
    )
    return backlog.fillna({"reason": "absent"}).select(
        "address", "reason", "deeds", "first_line_id"
    )


def property_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale with the other sales in a bounding box around it."""
    sales = read_sales(spark, data_dir)
    totals = box_sums(sales, sales, NEIGHBOURHOOD, _neighbour_measures())
    excluding_self = totals.withColumns(
        {name: F.col(name) - value for name, value in _neighbour_measures().items()}
    )
    return excluding_self.select(
        "line_id", *_neighbour_comparison_columns(F.col("price"))
    )


def property_nearby_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales near each requested address by number of rooms."""
    requests = validate_requests(
        _read_requests(spark, data_dir), "body", {"address": "string"}
    )
    geocoded, sales = run_concurrently(
        spark,
        lambda: _geocode_requests(requests, read_gazetteer(spark, data_dir)),
        lambda: read_sales(spark, data_dir),
    )
    room_indicators = {
        f"rooms_{rooms}": (F.col("rooms") == rooms).cast("double")
        for rooms in ROOM_COUNTS
    }
    by_rooms = F.map_from_arrays(
        F.lit(list(ROOM_COUNTS)), F.array(*room_indicators).cast("array<bigint>")
    )
    counts = box_sums(geocoded, sales, NEIGHBOURHOOD, room_indicators)
    return counts.select(
        "request_id", F.explode(by_rooms).alias("rooms", "nearby_sales")
    ).where("nearby_sales > 0")


def sales_near(
    spark: SparkSession, data_dir: str, addresses: Sequence[str]
) -> DataFrame:
    """Return the individual sales near a small list of addresses, with labels for display on a map."""
    geocoded = _geocode_requests(
        literal_table(spark, zip(addresses), "address string"),
        read_gazetteer(spark, data_dir),
    )
    nearby = box_join(geocoded, read_sales(spark, data_dir), NEIGHBOURHOOD).select(
        "address", "nearby.*"
    )
    return nearby.withColumns(
        {
            "price_label": format_amount("price", " €"),
            "surface_label": format_amount("surface", " m²"),
        }
    )


def property_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Predict each test flat's price as the mean price of its ``k`` nearest training sales, using exact k-NN."""
    sales = _split(read_sales(spark, data_dir))
    scaled = fit_preprocessor(
        sales.where("split = 'train'"), VALUATION_PROBLEM.numbers, [], MINMAX
    ).transform(sales)
    points = scaled.selectExpr("line_id AS id", "features", "price AS label", "split")
    neighbours = nearest_neighbours(
        points.where("split = 'test'"), points.where("split = 'train'"), k
    )
    return neighbours.withColumn("prediction", mean_label()).selectExpr(
        "id AS line_id",
        "label AS price",
        "neighbours[0].id AS nearest_id",
        "element_at(neighbours, -1).distance AS farthest_distance",
        "prediction",
    )


def train_valuation_model(output: JobOutput, data_dir: str) -> DataFrame:
    """Write the dataset as ``sales``, train the valuation model on those files, and save it as ``model``.

    Returns the sales with their ``split`` column.
    """
    sales_path = output.csv("sales", read_sales(output.spark, data_dir))
    sales = _split(materialize(read_csv(output.spark, sales_path, SALE_SCHEMA)))
    save_model(
        output.spark,
        VALUATION_PROBLEM.fit(
            sales.where("split = 'train'"), VALUATION_LEARNER, ORDINAL
        ),
        output.path("model"),
    )
    return sales


def property_price_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the valuation model, score every sale with the reloaded model, and report R²."""
    output = JobOutput(spark, "property_price_train", output_dir)
    sales = train_valuation_model(output, data_dir)
    scored = (
        load_model(spark, output.path("model"))
        .transform(sales)
        .select("line_id", "split", "price", "prediction")
    )
    output.report("r2", VALUATION_PROBLEM.score_by_split(scored))
    return scored


def property_feature_importance(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Return each feature's importance in the saved valuation model, as its share of the error reduction."""
    model = load_model(
        spark, os.path.join(_ensure_trained_dir(spark, data_dir, trained_dir), "model")
    )
    return literal_table(
        spark,
        model.ranked_features(by_column=True),
        "feature string, importance double, importance_rank int",
    )


def value_flats(
    requests: DataFrame | Sequence[Mapping[str, Any]],
    model: TableModel,
    sales: DataFrame,
    gazetteer: DataFrame,
) -> DataFrame:
    """Estimate each requested flat's price and compare it with nearby sales.

    ``requests`` is either a ``(request_id, body)`` DataFrame with JSON bodies or a small sequence of records,
    which are assigned request IDs starting at 0.
    """
    if not isinstance(requests, DataFrame):
        bodies = enumerate(map(json.dumps, requests))
        requests = literal_table(
            sales.sparkSession, bodies, "request_id bigint, body string"
        )
    outcome = first_match(
        [(F.isnotnull("error"), "invalid"), (F.isnull("latitude"), "not_located")], "ok"
    )
    validated = _geocode_requests(
        validate_requests(requests, "body", REQUEST_FIELDS), gazetteer
    ).withColumn("outcome", outcome)
    estimate = F.rint("prediction").cast("bigint")
    valuations = model.transform(
        box_sums(
            validated.where("outcome = 'ok'"),
            sales,
            NEIGHBOURHOOD,
            _neighbour_measures(),
        )
    ).select(
        "request_id",
        "outcome",
        estimate.alias("estimate"),
        format_amount(estimate, " €").alias("estimate_label"),
        *_neighbour_comparison_columns(estimate),
    )
    rejected = validated.where("outcome != 'ok'").select("request_id", "outcome")
    return valuations.unionByName(rejected, allowMissingColumns=True).select(
        "request_id",
        "outcome",
        "estimate",
        "estimate_label",
        "neighbours",
        "area_unit_price",
        "surface_delta",
        "price_delta",
        "unit_price_delta",
    )


def property_valuation(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    records: Sequence[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Estimate prices for all logged flat requests, or the given ``records``, using the saved model and dataset."""
    artifact_dir = _ensure_trained_dir(spark, data_dir, trained_dir)
    return value_flats(
        _read_requests(spark, data_dir) if records is None else records,
        load_model(spark, os.path.join(artifact_dir, "model")),
        read_csv(spark, os.path.join(artifact_dir, "sales"), SALE_SCHEMA),
        read_gazetteer(spark, data_dir),
    )


def _read_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "property_deeds"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "quote_requests")
    return requests.where("service = 'flat'").select("request_id", "body").distinct()


def _split(sales: DataFrame) -> DataFrame:
    return split_random(sales, "line_id", {"test": TEST_SHARE})


def _geocode_requests(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return materialize(
        geocode_places(requests, gazetteer.dropna(), "address", must_contain=TOWN)
    )


def _ensure_trained_dir(
    spark: SparkSession, data_dir: str, trained_dir: str | None
) -> str:
    """Return ``trained_dir`` if given; otherwise train a new model and return its output directory."""
    if trained_dir:
        return trained_dir
    output = JobOutput(spark, "property_price_train")
    train_valuation_model(output, data_dir)
    return output.folder


def _neighbour_measures() -> dict[str, Column]:
    return {
        "sales_around": F.lit(1.0),
        "price_around": F.col("price"),
        "surface_around": F.col("surface"),
    }


def _neighbour_comparison_columns(price: Column) -> list[Column]:
    """Return the neighbours' count, means and unit price (the ratio of the means), and the flat's deltas."""
    mean_price, mean_surface = (
        F.try_divide(total, "sales_around")
        for total in ("price_around", "surface_around")
    )
    unit_price = F.try_divide(mean_price, mean_surface)
    return [
        F.col("sales_around").cast("bigint").alias("neighbours"),
        mean_price.alias("mean_price"),
        mean_surface.alias("mean_surface"),
        unit_price.alias("area_unit_price"),
        (price - mean_price).alias("price_delta"),
        (F.col("surface") - mean_surface).alias("surface_delta"),
        (F.try_divide(price, "surface") - unit_price).alias("unit_price_delta"),
    ]
