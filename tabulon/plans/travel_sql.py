"""DuckDB SQL queries for the geocoding and forecast tables."""

PARSED_RESPONSES_CTE = """
    WITH answered AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document,
               row_number() OVER (PARTITION BY kind, place ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_latest
        FROM travel_fetches WHERE http_status = 200 AND kind IN ('geocode', 'forecast')
    ),
    readings AS (
        SELECT fetch_id, (entry - 1)::INT AS list_position, place, reading ->> 'dt_txt' AS dt_txt,
               (reading ->> 'pop')::DOUBLE AS pop, (reading ->> '$.main.feels_like')::DOUBLE AS feels_like,
               (reading ->> '$.rain.3h')::DOUBLE AS rain_3h, fetched_at, is_latest
        FROM (
            SELECT *, unnest(document -> '$.list[*]') AS reading,
                   generate_subscripts((document -> '$.list[*]'), 1) AS entry
            FROM answered WHERE kind = 'forecast'
        )
    ),
    geocoded AS (
        SELECT place, CASE WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)::INT END AS candidates,
               document ->> '$[0].display_name' AS display_name,
               try_cast(document ->> '$[0].lat' AS DOUBLE) AS lat, try_cast(document ->> '$[0].lon' AS DOUBLE) AS lon
        FROM answered WHERE kind = 'geocode' AND is_latest
    ),
    located AS (FROM geocoded WHERE lat IS NOT NULL AND lon IS NOT NULL)
"""

FORECAST_READINGS = (
    f"{PARSED_RESPONSES_CTE} SELECT * EXCLUDE (fetched_at, is_latest) FROM readings"
)

DESTINATION_GEOCODE = f"""{PARSED_RESPONSES_CTE}
    SELECT place,
           CASE WHEN located.place IS NOT NULL THEN 'ok' WHEN geocoded.place IS NULL THEN 'not_fetched'
                WHEN geocoded.candidates = 0 THEN 'no_candidate' ELSE 'malformed' END AS outcome,
           located.* EXCLUDE (place),
           'https://geo.example/?q=' || replace(place, ' ', '+') || '&format=json' AS request_url
    FROM (SELECT DISTINCT place FROM travel_fetches) LEFT JOIN geocoded USING (place) LEFT JOIN located USING (place)
"""

DESTINATION_WEATHER_ETL = f"""{PARSED_RESPONSES_CTE},
    noon AS (
        SELECT place, round_even(sum(round(pop * 1e6)) / (1e4 * count(pop)), 0) / 100 AS rain,
               sum(round(feels_like * 1e6)) / (1e6 * count(feels_like)) AS warmth
        FROM readings WHERE is_latest AND contains(dt_txt, '12:00:00') GROUP BY place
    )
    SELECT row_number() OVER (ORDER BY place) - 1 AS id, place, trunc(rain * 100)::INT AS pop,
           trunc(warmth)::INT AS perceived_temperature, display_name, lat, lon
    FROM noon JOIN located USING (place) WHERE rain IS NOT NULL AND warmth IS NOT NULL
"""
