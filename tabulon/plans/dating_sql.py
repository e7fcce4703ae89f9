"""DuckDB SQL for the speed-dating scorecard reports."""

from tabulon.plans.common_sql import correlations

_RATING_COLUMNS = ["attr", "sinc", "intel", "fun", "amb", "shar"]
_CORRELATION_COLUMNS = [
    "gender",
    "is_match",
    "decision",
    "age",
    "race",
    "field_cd",
    "match_es",
    *_RATING_COLUMNS,
    "attr1_1",
]

_IMPUTED_CTE = """
    WITH filled AS (
        SELECT * REPLACE (
            coalesce(age, median(age) OVER ()) AS age,
            coalesce(race, median(race) OVER ()) AS race,
            coalesce(field_cd, median(field_cd) OVER ()) AS field_cd,
            coalesce(match_es, median(match_es) OVER ()) AS match_es
        ) FROM date_meetings
    )
"""

_GAPS_CTE = f"""{_IMPUTED_CTE},
    gaps AS (
        SELECT mode, iid, match_es AS expected, count(*) FILTER (is_match = 1) AS matches, expected - matches AS gap
        FROM (SELECT 'all' AS mode, * FROM filled UNION ALL SELECT 'matched', * FROM date_meetings WHERE is_match = 1)
        WHERE match_es IS NOT NULL GROUP BY mode, iid, match_es
    )
"""

DATING_SURVEY_CLEAN = f"""{_IMPUTED_CTE}
    SELECT card_id, iid, pid, wave, gender, is_match, decision, age, race, field_cd,
           try_cast(replace(income, ',', '') AS DOUBLE) AS income,
           match_es, attr, sinc, intel, fun, amb, shar, attr1_1
    FROM filled
"""

DATING_DEMOGRAPHICS = """
    WITH persons AS (
        SELECT any_value(gender ORDER BY card_id) AS gender,
               coalesce(any_value(age ORDER BY card_id), (SELECT median(age) FROM date_meetings)) AS age,
               coalesce(any_value(race ORDER BY card_id), (SELECT median(race) FROM date_meetings)) AS race,
               coalesce(any_value(field_cd ORDER BY card_id), (SELECT median(field_cd) FROM date_meetings)) AS field
        FROM date_meetings GROUP BY iid
    ),
    genders AS (SELECT gender, count(*) AS gender_persons, avg(age) AS mean_age FROM persons GROUP BY gender),
    answers AS (
        SELECT gender, unnest(['age', 'race', 'field_cd']) AS attribute, unnest([age, race, field]) AS answer
        FROM persons
    )
    SELECT gender, attribute, answer, count(*) AS persons, gender_persons, mean_age
    FROM answers JOIN genders USING (gender) WHERE answer IS NOT NULL GROUP BY ALL
"""

DATING_PAIR_STATS = """
    SELECT count(*) AS cards, round_even(cards / 2, 0)::BIGINT AS dates, count(DISTINCT iid) AS persons,
           round_even(count(matched) / 2, 0)::BIGINT AS matches, 100 * count(matched) / nullif(cards, 0) AS match_pct,
           count(DISTINCT matched) AS matched_persons,
           100 * matched_persons / nullif(persons, 0) AS matched_persons_pct
    FROM (SELECT iid, CASE WHEN is_match = 1 AND match_es IS NOT NULL THEN iid END AS matched FROM date_meetings)
"""

DATING_CORRELATION_MATRIX = f"""{_IMPUTED_CTE}
    SELECT column_a, column_b, pairs, abs(correlation) AS abs_correlation
    FROM ({correlations("filled", "card_id", _CORRELATION_COLUMNS)})
"""

DATING_DECISION_DRIVERS = f"""
    WITH segmented AS (
        SELECT 'all' AS segment, * FROM date_meetings
        UNION ALL SELECT 'women', * FROM date_meetings WHERE gender = 0
        UNION ALL SELECT 'men', * FROM date_meetings WHERE gender = 1
    ),
    strengths AS (
        SELECT segment, column_b AS criterion, round_even(abs(correlation), 2) AS strength, pairs
        FROM ({correlations("segmented", "card_id", ["decision", *_RATING_COLUMNS], "segment")})
        WHERE column_a = 'decision' AND column_b != 'decision' AND correlation IS NOT NULL
    )
    SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY strength DESC, criterion))::INT AS strength_rank,
           criterion, strength, pairs
    FROM strengths QUALIFY strength_rank <= 4
"""

DATING_EXPECTATION_GAPS = f"""{_GAPS_CTE}
    SELECT *, row_number() OVER (PARTITION BY mode ORDER BY gap, iid, expected) - 1 AS gap_position FROM gaps
"""

DATING_EXPECTATION_REPORT = f"""{_GAPS_CTE}
    SELECT mode, count(*) AS entries, count(*) FILTER (gap = 0) AS spot_on,
           count(*) FILTER (abs(gap) = 1) AS off_by_1, count(*) FILTER (abs(gap) = 2) AS off_by_2,
           count(*) FILTER (abs(gap) = 3) AS off_by_3,
           count(*) FILTER (gap > 3) AS too_confident, count(*) FILTER (gap < -3) AS too_modest,
           max(matches) AS max_matches, max(expected) AS max_expected, max(gap) AS max_gap
    FROM gaps GROUP BY mode
"""
