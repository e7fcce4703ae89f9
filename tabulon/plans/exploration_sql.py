"""DuckDB SQL for the table profiles and feature preprocessing presets."""

from tabulon.plans.cars import NUMERIC_COLUMNS, OPTION_COLUMNS, PRICE, TEXT_COLUMNS
from tabulon.plans.common_sql import split_by_hash


def _unpivot_sql(
    columns: list[str], data_type: str, table: str = "car_listings"
) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {name}::{data_type} AS x FROM {table}"
        for name in columns
    )


_UNPIVOTED_CTE = f"""
    WITH numbers AS ({_unpivot_sql([*NUMERIC_COLUMNS, PRICE], "DOUBLE")}),
    categories AS ({_unpivot_sql([*TEXT_COLUMNS, *OPTION_COLUMNS], "VARCHAR")}),
    counted AS (SELECT column_name, x, count(*) AS n FROM categories GROUP BY ALL),
    spreads AS (
        SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
               quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
        FROM numbers GROUP BY column_name
    )
"""

DESCRIBE_TABLE = f"""{_UNPIVOTED_CTE}
    FROM spreads UNION ALL BY NAME
    SELECT column_name, sum(n)::BIGINT AS n, count(*) AS distinct_count,
           first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
    FROM counted WHERE x IS NOT NULL GROUP BY column_name
"""

VALUE_COUNTS = f"""{_UNPIVOTED_CTE}
    SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, x NULLS LAST))::INT AS count_rank,
           x AS category, n, 100 * n / (SELECT count(*) FROM car_listings) AS share_pct
    FROM counted
"""

BOX_STATS = f"""{_UNPIVOTED_CTE},
    fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM spreads)
    SELECT column_name, n, q1, median, q3,
           min(x) FILTER (x BETWEEN low AND high) AS whisker_low,
           max(x) FILTER (x BETWEEN low AND high) AS whisker_high,
           count(*) FILTER (x < low) AS outliers_low, count(*) FILTER (x > high) AS outliers_high
    FROM numbers JOIN fences USING (column_name) GROUP BY ALL
"""

CSV_PROFILE = f"""
    WITH cells AS (
        SELECT column_name, CASE WHEN x NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL') THEN x END AS cell
        FROM ({_unpivot_sql(["car_id", *TEXT_COLUMNS, *NUMERIC_COLUMNS, *OPTION_COLUMNS, PRICE], "VARCHAR")})
    ),
    header AS (SELECT name AS column_name, cid::INT AS column_position FROM pragma_table_info('car_listings'))
    SELECT column_name, column_position,
           CASE count(cell) WHEN 0 THEN 'empty' WHEN count(try_cast(cell AS DOUBLE)) THEN 'numeric'
                ELSE 'categorical' END AS column_role,
           count(*) AS row_count, (count(*) OVER ())::INT AS column_count,
           count(*) - count(cell) AS null_count, 100 * null_count / row_count AS null_pct,
           count(DISTINCT cell) AS distinct_count, distinct_count = 1 AS is_constant,
           CASE WHEN column_role = 'categorical' THEN if(distinct_count > 11, 'high', 'low') END AS cardinality
    FROM cells JOIN header USING (column_name) GROUP BY column_name, column_position
"""

_SPLIT_UNPIVOTED_CTE = f"""
    WITH priced AS (SELECT *, {split_by_hash("car_id", 5)} AS split FROM car_listings WHERE {PRICE} IS NOT NULL),
    filled AS (
        SELECT car_id, column_name, split, x,
               coalesce(x, avg(x) FILTER (split = 'train') OVER (PARTITION BY column_name)) AS number
        FROM ({_unpivot_sql(NUMERIC_COLUMNS, "DOUBLE", "priced")})
    ),
    scales AS (
        SELECT column_name, avg(x) AS mean, stddev_pop(number) AS deviation, min(x) AS low, max(x) AS high
        FROM filled WHERE split = 'train' GROUP BY column_name
    ),
    categories AS ({_unpivot_sql([*TEXT_COLUMNS, *OPTION_COLUMNS], "VARCHAR", "priced")}),
    seen AS (SELECT column_name, x, count(*) AS n FROM categories WHERE split = 'train' GROUP BY ALL)
"""

FEATURES_STANDARD_PRESET = f"""{_SPLIT_UNPIVOTED_CTE},
    known AS (
        SELECT column_name, count(x) > 11 AS is_coded, list_sort(list(DISTINCT coalesce(x, 'missing'))) AS sorted
        FROM seen GROUP BY column_name
    ),
    placed AS (
        SELECT *, list_position(sorted, coalesce(x, 'missing')) AS place FROM categories JOIN known USING (column_name)
    )
    SELECT car_id, column_name AS input_column, split, column_name AS feature,
           if(x IS NULL OR low = high, 0, (x - mean) / deviation) AS value
    FROM filled JOIN scales USING (column_name)
    UNION ALL
    SELECT car_id, column_name, split, if(is_coded, column_name, column_name || '_' || sorted[place]),
           if(is_coded, coalesce(place - 1, len(sorted)), (place IS NOT NULL)::INT)
    FROM placed
"""

FEATURES_MINMAX_PRESET = f"""{_SPLIT_UNPIVOTED_CTE},
    known AS (
        SELECT column_name, first(x ORDER BY n DESC, x) AS commonest, list(x ORDER BY x)[2:] AS encoded
        FROM seen WHERE x IS NOT NULL GROUP BY column_name
    ),
    placed AS (
        SELECT *, list_position(encoded, coalesce(x, commonest)) AS place FROM categories JOIN known USING (column_name)
    )
    SELECT car_id, column_name AS input_column, split, column_name AS feature,
           if(low = high, 0, (number - low) / (high - low)) AS value
    FROM filled JOIN scales USING (column_name)
    UNION ALL
    SELECT car_id, column_name, split, column_name || '_' || encoded[place], (place IS NOT NULL)::INT FROM placed
"""

SORTED_PAGE = f"""
    SELECT row_number() OVER (ORDER BY {PRICE} DESC NULLS LAST, mileage NULLS LAST, car_id) - 1 AS row_position,
           car_id, model_key, mileage, {PRICE}
    FROM car_listings QUALIFY row_position BETWEEN 100 AND 1099
"""
