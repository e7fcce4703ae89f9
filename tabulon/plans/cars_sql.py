"""DuckDB reference queries for the car reports that have a closed-form result."""

from tabulon.plans.cars import NUMERIC_COLUMNS, OPTION_COLUMNS
from tabulon.plans.common_sql import correlations, split_by_hash

_VALID_LISTINGS_CTE = f"""
    WITH kept AS (
        SELECT *, rental_price_per_day AS price, {split_by_hash("car_id", 5)} AS split FROM car_listings
        WHERE mileage > 0 AND mileage <= 800000 AND engine_power > 50 AND engine_power < 400 AND price < 300
    )
"""

SPLIT_LISTINGS = (
    f"{_VALID_LISTINGS_CTE} SELECT * EXCLUDE (rental_price_per_day) FROM kept"
)

CAR_FILTER_FUNNEL = """
    WITH judged AS (
        SELECT [mileage > 0, mileage <= 800000, engine_power > 50, engine_power < 400,
                rental_price_per_day < 300] AS met,
               unnest(range(1, 6))::INT AS step,
               unnest(['positive_mileage', 'plausible_mileage', 'enough_power', 'plausible_power',
                       'plausible_price']) AS rule
        FROM car_listings
    )
    SELECT step, rule, count(*) FILTER (len([x FOR x IN met[:step - 1] IF x]) = step - 1) AS rows_before,
           count(*) FILTER (len([x FOR x IN met[:step] IF x]) = step) AS rows_after, rows_before - rows_after AS removed
    FROM judged GROUP BY step, rule
"""

CAR_PRICE_CORRELATIONS = _VALID_LISTINGS_CTE + correlations(
    "kept", "car_id", [*NUMERIC_COLUMNS, *OPTION_COLUMNS, "price"]
)

REGRESSION_METRICS = f"""{_VALID_LISTINGS_CTE},
    makes AS (SELECT model_key, avg(price) AS mean FROM kept WHERE split = 'train' GROUP BY model_key),
    plain AS (SELECT *, avg(price) FILTER (split = 'train') OVER () AS overall FROM kept),
    predicted AS (
        SELECT 'mean' AS model, 0 AS p, split, price, overall AS prediction FROM plain
        UNION ALL
        SELECT 'make_mean', (SELECT count(model_key)::INT FROM makes), split, price, coalesce(mean, overall)
        FROM plain LEFT JOIN makes USING (model_key)
    ),
    scored AS (
        SELECT model, split, count(*) AS n, p, sqrt(avg(pow(price - prediction, 2))) AS rmse,
               1 - rmse * rmse / nullif(var_pop(price), 0) AS r2,
               1 - (1 - r2) * (n - 1) / nullif(n - p - 1, 0) AS adjusted_r2
        FROM predicted GROUP BY model, split, p
    )
    SELECT * REPLACE (if(abs(r2) <= 1e-12, 0, r2) AS r2, if(abs(adjusted_r2) <= 1e-12, 0, adjusted_r2) AS adjusted_r2)
    FROM scored
"""

CONFUSION_MATRIX = f"""{_VALID_LISTINGS_CTE},
    typed AS (FROM kept WHERE car_type IS NOT NULL),
    centres AS (
        SELECT car_type AS name, avg(engine_power) AS x, avg(price) AS y FROM typed WHERE split = 'train' GROUP BY name
    ),
    guesses AS (
        SELECT car_type,
               (SELECT first(name ORDER BY pow(engine_power - x, 2) + pow(price - y, 2), name) FROM centres) AS guess
        FROM typed WHERE split = 'test'
    ),
    cells AS (
        SELECT car_type AS actual, unnest((SELECT list(DISTINCT car_type) FROM typed)) AS predicted
        FROM (SELECT DISTINCT car_type FROM typed)
    )
    SELECT actual, predicted, (SELECT count(*) FROM guesses WHERE car_type = actual AND guess = predicted) AS n,
           (SELECT 2 * count(*) FROM guesses WHERE car_type = actual AND guess = actual)
           / (SELECT greatest(sum((car_type = actual)::INT + (guess = actual)::INT), 1) FROM guesses) AS actual_f1
    FROM cells
"""
