"""Brute-force DuckDB SQL queries for the flat sales and their neighbourhoods."""

from tabulon.plans.common_sql import split_by_hash


def _parse_number_sql(name: str) -> str:
    return f"coalesce(try_cast(replace({name}, ',', '.') AS DOUBLE), 0)"


_TOTAL_LOT_AREA = " + ".join(
    _parse_number_sql(f"surface_carrez_{lot}") for lot in range(1, 6)
)
_IS_NEAR = "abs(other.latitude - own.latitude) < 0.005::DOUBLE AND abs(other.longitude - own.longitude) < 0.01::DOUBLE"

_SALES_CTE = f"""
    WITH in_department AS (FROM property_deeds WHERE code_departement = '75'),
    flats AS (FROM in_department WHERE type_local = 'Appartement'),
    sold AS (FROM flats WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement')),
    once AS (
        SELECT min(line_id) AS line_id, nature_mutation, type_local, {_parse_number_sql("valeur_fonciere")} AS price,
               trunc({_parse_number_sql("nombre_pieces_principales")})::INT AS rooms,
               coalesce(nullif({_TOTAL_LOT_AREA}, 0), {_parse_number_sql("surface_reelle_bati")}) AS surface,
               no_voie || ' ' || type_de_voie || ' ' || voie || ' ' || code_postal || ' PARIS FRANCE' AS address
        FROM sold GROUP BY ALL
    ),
    with_rooms AS (FROM once WHERE rooms > 0),
    few_rooms AS (FROM with_rooms WHERE rooms < 8),
    ordinary AS (FROM few_rooms WHERE surface < 260),
    points AS (
        FROM (SELECT DISTINCT address, try_cast(COLUMNS('itude') AS DOUBLE) FROM address_points)
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ),
    sales AS (SELECT * EXCLUDE (address) FROM ordinary JOIN points USING (address))
"""

PROPERTY_DATASET_BUILD = f"{_SALES_CTE} FROM sales"

_STAGES = [
    "property_deeds",
    "in_department",
    "flats",
    "sold",
    "once",
    "with_rooms",
    "few_rooms",
    "ordinary",
    "sales",
]

PROPERTY_FILTER_FUNNEL = f"""{_SALES_CTE},
    steps AS (
        SELECT [{", ".join(f"(SELECT count(*) FROM {stage})" for stage in _STAGES)}] AS sizes,
               unnest(range(1, 9)) AS step,
               unnest(['department', 'flat', 'sale', 'repeats', 'has_rooms', 'few_rooms', 'surface', 'located']) AS rule
    )
    SELECT step::INT AS step, rule, sizes[step] AS rows_before, sizes[step + 1] AS rows_after,
           rows_before - rows_after AS removed
    FROM steps
"""

PROPERTY_GEOCODE_BACKLOG = f"""{_SALES_CTE}
    SELECT address, if(address IN (SELECT address FROM address_points), 'unresolved', 'absent') AS reason,
           count(*) AS deeds, min(line_id) AS first_line_id
    FROM ordinary ANTI JOIN points USING (address) WHERE address IS NOT NULL GROUP BY address
"""

PROPERTY_COMPARABLES = f"""{_SALES_CTE}
    SELECT own.line_id, count(other.line_id) AS neighbours, avg(other.price) AS mean_price,
           avg(other.surface) AS mean_surface, mean_price / nullif(mean_surface, 0) AS area_unit_price,
           own.price - mean_price AS price_delta, own.surface - mean_surface AS surface_delta,
           own.price / nullif(own.surface, 0) - area_unit_price AS unit_price_delta
    FROM sales own LEFT JOIN sales other ON other.line_id != own.line_id AND {_IS_NEAR}
    GROUP BY own.line_id, own.price, own.surface
"""

PROPERTY_NEARBY_ROOMS = f"""{_SALES_CTE},
    asked AS (
        SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END::JSON ->> '$.address' AS address
        FROM quote_requests WHERE service = 'flat'
    )
    SELECT request_id, rooms, count(*) AS nearby_sales
    FROM asked JOIN points own USING (address) JOIN sales other ON {_IS_NEAR}
    WHERE contains(upper(address), 'PARIS') GROUP BY ALL
"""


def _min_max_scale_sql(name: str) -> str:
    min_sql, max_sql = (
        f"{agg}({name}) FILTER (split = 'train') OVER ()" for agg in ("min", "max")
    )
    return f"coalesce(({name} - {min_sql}) / nullif({max_sql} - {min_sql}, 0), 0)"


PROPERTY_NEAREST_NEIGHBOURS = f"""{_SALES_CTE},
    scaled AS (
        SELECT line_id, price, split,
               [{", ".join(map(_min_max_scale_sql, ["rooms", "surface", "latitude", "longitude"]))}] AS point
        FROM (SELECT *, {split_by_hash("line_id", 5)} AS split FROM sales)
    ),
    ranked AS (
        SELECT own.line_id, own.price, other.line_id AS other_id, other.price AS other_price,
               list_distance(own.point, other.point) AS distance,
               row_number() OVER (PARTITION BY own.line_id ORDER BY round(distance, 9), other.line_id) AS place
        FROM scaled own JOIN scaled other ON own.split = 'test' AND other.split = 'train' QUALIFY place <= 5
    )
    SELECT line_id, price, arg_min(other_id, place) AS nearest_id, arg_max(distance, place) AS farthest_distance,
           avg(other_price) AS prediction
    FROM ranked GROUP BY line_id, price
"""
