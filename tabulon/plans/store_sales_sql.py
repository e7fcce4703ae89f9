"""DuckDB SQL queries for cleaning the weekly store reports."""

from tabulon.plans.common_sql import correlations, split_by_hash

_CORRELATION_COLUMNS = [
    "weekly_sales",
    "holiday_flag",
    "temperature",
    "fuel_price",
    "cpi",
    "unemployment",
    "year",
    "month",
    "day",
]


def _sigma_filter_sql(column: str, table: str) -> str:
    return f"""
        FROM {table}
        QUALIFY {column} IS NULL OR abs({column} - avg({column}) OVER ()) < 3 * coalesce(stddev_samp({column}) OVER (), 0)
    """


STORE_SALES_PREPARE = f"""
    WITH dated AS (
        SELECT *, try_strptime(week_date, '%d-%m-%Y')::DATE AS d FROM store_weeks
        WHERE weekly_sales IS NOT NULL AND strftime(d, '%d-%m-%Y') = week_date
    ),
    days AS (SELECT unnest(range(min(d) - 1, max(d) + 2, INTERVAL 1 DAY))::DATE AS d FROM dated),
    holidays AS (
        SELECT d + CASE dayname(d) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END AS d FROM days
        WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
           OR (strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021)
        UNION ALL
        FROM days
        WHERE strftime(d, '%b %a ') || (day(d) + 6) // 7
              IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
           OR (strftime(d, '%b %a') = 'May Mon' AND month(d + 7) = 6)
    ),
    by_temperature AS ({_sigma_filter_sql("temperature", "dated")}),
    by_fuel AS ({_sigma_filter_sql("fuel_price", "by_temperature")}),
    by_cpi AS ({_sigma_filter_sql("cpi", "by_fuel")}),
    usual AS ({_sigma_filter_sql("unemployment", "by_cpi")})
    SELECT report_id, {split_by_hash("report_id", 5)} AS split, store,
           year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
           coalesce(holiday_flag, (d IN (FROM holidays))::DOUBLE) AS holiday_flag,
           weekly_sales, temperature, fuel_price, cpi, unemployment
    FROM usual
"""

STORE_SALES_CORRELATIONS = f"WITH prepared AS ({STORE_SALES_PREPARE})" + correlations(
    "prepared", "report_id", _CORRELATION_COLUMNS
)

STORE_SALES_DROP_CONSTANTS = f"""
    WITH prepared AS ({STORE_SALES_PREPARE}),
    cells AS (
        SELECT report_id,
               unnest(['store', 'holiday_flag', 'temperature', 'fuel_price', 'cpi', 'unemployment',
                       'year', 'month', 'day', 'weekday']) AS feature,
               unnest([store, holiday_flag, temperature, fuel_price, cpi, unemployment,
                       year, month, day, isodow(make_date(year, month, day)) - 1]::DOUBLE[]) AS value
        FROM prepared
    )
    FROM cells WHERE feature IN (SELECT feature FROM cells GROUP BY feature HAVING count(DISTINCT value) > 1)
"""
