"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from tabulon.plans.pickups_sql import PICKUP_SLOT_COUNTS
from tabulon.plans.travel_sql import PARSED_RESPONSES_CTE

STREAM_PICKUP_SLOT_COUNTS = PICKUP_SLOT_COUNTS

STREAM_FORECAST_UPSERT = f"""{PARSED_RESPONSES_CTE}
    SELECT place, dt_txt, fetch_id, pop, feels_like FROM readings WHERE dt_txt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY place, dt_txt ORDER BY fetched_at DESC, fetch_id DESC, list_position DESC
    ) = 1
"""
