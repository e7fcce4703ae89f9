"""DuckDB SQL queries for the pickup tables."""

from tabulon.plans.common_sql import seeded_hash_sql

PICKUP_INGEST = r"""
    SELECT pickup_id, try_strptime(date_time, '%m/%d/%Y %H:%M:%S') AS pickup_time,
           (isodow(pickup_time) - 1)::INT AS weekday, hour(pickup_time)::INT AS hour, lat, lon
    FROM ride_pickups
    WHERE contains(file_name, 'raw-data') AND contains(file_name, '14.csv') AND lat IS NOT NULL AND lon IS NOT NULL
      AND regexp_full_match(date_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d') AND pickup_time IS NOT NULL
"""

PICKUP_SLOT_COUNTS = f"""
    SELECT weekday, hour, left(dayname(pickup_time), 2) || strftime(pickup_time, '%H') AS slot_label,
           count(*) AS pickups, avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM ({PICKUP_INGEST}) GROUP BY ALL
"""

PICKUP_SAMPLE = f"""
    SELECT pickup_id, row_number() OVER (ORDER BY {seeded_hash_sql("pickup_id")}) - 1 AS draw, date_time, lat, lon
    FROM ride_pickups QUALIFY draw < round_even(count(*) OVER () / 20, 0)
"""
