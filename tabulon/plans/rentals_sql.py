"""DuckDB SQL queries for the car rental reports."""

_CLEANED_CTE = """
    WITH cleaned AS (
        SELECT *, CASE WHEN rental_state = 'canceled' THEN NULL ELSE delay_at_checkout_in_minutes END AS delay
        FROM car_rentals
        WHERE rental_state IS DISTINCT FROM 'ended' OR delay_at_checkout_in_minutes IS NOT NULL
    ),
    typed AS (FROM cleaned WHERE checkin_type IS NOT NULL),
    late AS (FROM typed WHERE delay > 0 AND delay <= 500),
    handovers AS (
        SELECT late.checkin_type, late.delay, follower.time_delta_with_previous_rental_in_minutes AS gap
        FROM late JOIN cleaned follower ON follower.previous_ended_rental_id = late.rental_id
        WHERE gap IS NOT NULL
    )
"""

RENTAL_CLEAN = f"""{_CLEANED_CTE}
    SELECT rental_id, car_id, checkin_type, rental_state, delay AS delay_minutes,
           coalesce(abs(delay) <= 500, false) AS in_range,
           previous_ended_rental_id, time_delta_with_previous_rental_in_minutes
    FROM cleaned
"""

RENTAL_DELAY_ANALYSIS = f"""{_CLEANED_CTE}
    SELECT checkin_type, count(*) AS rentals,
           count(*) FILTER (abs(delay) <= 500) AS measured,
           count(*) FILTER (delay > 0 AND delay <= 500) AS late,
           100 * late / nullif(measured, 0) AS late_pct,
           avg(delay) FILTER (rental_state = 'ended') AS mean_delay,
           median(delay) FILTER (rental_state = 'ended') AS median_delay,
           (SELECT count(*) FROM handovers h WHERE h.checkin_type = t.checkin_type) AS handovers,
           (SELECT count(*) FROM handovers h WHERE h.checkin_type = t.checkin_type AND gap < h.delay) AS conflicts,
           (SELECT count(*) FROM handovers h
            WHERE h.checkin_type = t.checkin_type AND gap < h.delay AND h.delay > 100) AS conflicts_over_100
    FROM typed t GROUP BY checkin_type
"""

RENTAL_THRESHOLD_DASHBOARD = f"""{_CLEANED_CTE}
    SELECT checkin_type, t::INT AS threshold, count(*) FILTER (delay > t) AS impacted,
           100 * impacted / count(*) AS impacted_pct
    FROM (SELECT *, unnest(range(10, 500, 10)) AS t FROM late) GROUP BY checkin_type, t
"""

RENTAL_DELAY_HISTOGRAM = f"""{_CLEANED_CTE}
    SELECT checkin_type, b::INT AS bin, (50 * b - 500)::DOUBLE AS bin_start, (50 * b - 450)::DOUBLE AS bin_end,
           count(*) FILTER (delay >= 50 * b - 500 AND (delay < 50 * b - 450 OR b = 19)) AS rentals
    FROM (SELECT *, unnest(range(20)) AS b FROM typed WHERE abs(delay) <= 500) GROUP BY checkin_type, b
"""

RENTAL_MARGIN_HISTOGRAM = f"""{_CLEANED_CTE}
    SELECT checkin_type, b::INT AS bin, (25 * b)::DOUBLE AS bin_start, (25 * b + 25)::DOUBLE AS bin_end,
           count(*) FILTER (delay - gap >= 25 * b AND (delay - gap < 25 * b + 25 OR b = 19)) AS conflicts
    FROM (SELECT *, unnest(range(20)) AS b FROM handovers WHERE gap < delay) GROUP BY checkin_type, b
"""

RENTAL_DELAY_DENSITY = f"""{_CLEANED_CTE},
    widths AS (
        SELECT checkin_type, stddev_samp(delay) * pow(count(*), -0.2) AS bandwidth
        FROM late GROUP BY ALL HAVING count(DISTINCT delay) > 1
    )
    SELECT checkin_type, m::INT AS minutes, bandwidth,
           avg(exp(-pow((m - delay) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, unnest(range(0, 501, 5)) AS m FROM late JOIN widths USING (checkin_type)) GROUP BY ALL
"""

RENTAL_STATE_SHARES = f"""{_CLEANED_CTE},
    counted AS (
        SELECT checkin_type, rental_state, count(*) AS rentals,
               (sum(count(*)) OVER (PARTITION BY checkin_type))::BIGINT AS type_rentals
        FROM typed WHERE rental_state IS NOT NULL GROUP BY checkin_type, rental_state
    )
    SELECT *, 100 * rentals / type_rentals AS share_pct,
           printf('%.2f%%', round_even(10000 * rentals / type_rentals, 0) / 100) AS share_label
    FROM counted
"""

RENTAL_REFERENCE_CHECK = f"""{_CLEANED_CTE},
    links AS (
        SELECT previous_ended_rental_id AS target, target IN (SELECT rental_id FROM cleaned) AS is_kept,
               target IN (SELECT rental_id FROM car_rentals) AS is_known
        FROM cleaned
    )
    SELECT count(*) AS rentals, count(target) AS with_previous, count(*) FILTER (is_kept) AS resolved,
           with_previous - resolved AS dangling, count(*) FILTER (is_known AND NOT is_kept) AS lost_by_cleaning
    FROM links
"""
