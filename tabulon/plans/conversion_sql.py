"""DuckDB SQL for the conversion reports that have a closed-form solution."""

from tabulon.plans.common_sql import correlations, split_by_hash

_VALID_VISITS_CTE = f"""
    WITH used AS (
        SELECT *, {split_by_hash("visit_id", 10, "converted")} AS split
        FROM site_visits WHERE age < 56 AND converted IN (0, 1)
    ),
    cells AS (
        SELECT visit_id, split, converted,
               unnest(['country', 'age', 'new_user', 'traffic_source', 'total_pages_visited']) AS feature,
               unnest([country, age::TEXT, new_user::TEXT, traffic_source, total_pages_visited::TEXT]) AS feature_value
        FROM used
    )
"""

_SEGMENTS_CTE = """
    WITH segments AS (
        SELECT * FROM (
            SELECT unnest(['all', 'country=' || country]) AS segment, converted = 1 AS hit, total_pages_visited AS pages
            FROM site_visits WHERE converted IN (0, 1) AND total_pages_visited IS NOT NULL
        ) WHERE segment IS NOT NULL
    )
"""

SPLIT_VISITS = f"{_VALID_VISITS_CTE} FROM used"

SPLIT_STRATIFIED = f"""{_VALID_VISITS_CTE}
    SELECT visit_id, converted, split,
           if(split = 'train', ntile(3) OVER (PARTITION BY converted, split ORDER BY visit_id) - 1, NULL)::INT AS fold
    FROM used
"""

CONVERSION_CORRELATIONS = _VALID_VISITS_CTE + correlations(
    "used", "visit_id", ["new_user", "total_pages_visited", "age", "converted"]
)

CONVERSION_FEATURE_DISTRIBUTION = f"""{_VALID_VISITS_CTE},
    classes AS (
        SELECT converted, count(*) AS class_visits, 100 * count(*) / sum(count(*)) OVER () AS class_pct
        FROM used GROUP BY converted
    ),
    counted AS (
        SELECT feature, converted, feature_value, count(*) AS visits
        FROM cells WHERE feature_value IS NOT NULL GROUP BY ALL
    )
    SELECT counted.*, visits / sum(visits) OVER (PARTITION BY feature, converted) AS probability,
           class_visits, class_pct
    FROM counted JOIN classes USING (converted)
"""

CONVERSION_NAIVE_BAYES = f"""{_VALID_VISITS_CTE},
    counted AS (
        SELECT visit_id, split, converted,
               count(*) FILTER (split = 'train' AND converted = 0) OVER alike AS alike_0,
               count(*) FILTER (split = 'train' AND converted = 1) OVER alike AS alike_1,
               count(*) FILTER (split = 'train' AND converted = 0) OVER whole AS all_0,
               count(*) FILTER (split = 'train' AND converted = 1) OVER whole AS all_1,
               count(DISTINCT [feature_value]) FILTER (split = 'train') OVER whole AS kinds
        FROM cells WINDOW whole AS (PARTITION BY feature), alike AS (PARTITION BY feature, feature_value)
    ),
    scored AS (
        SELECT visit_id, split, converted,
               min(all_0) * product((alike_0 + 1) / (all_0 + kinds)) AS score_0,
               min(all_1) * product((alike_1 + 1) / (all_1 + kinds)) AS score_1
        FROM counted GROUP BY ALL
    )
    SELECT visit_id, split, converted, score_1 / (score_0 + score_1) AS probability,
           (probability > 0.5)::INT AS prediction
    FROM scored
"""

CLASSIFICATION_METRICS = f"""{_SEGMENTS_CTE}
    SELECT segment, count(*) FILTER (hit AND pages > 10) AS tp, count(*) FILTER (NOT hit AND pages > 10) AS fp,
           count(*) FILTER (hit AND pages <= 10) AS fn, count(*) FILTER (NOT hit AND pages <= 10) AS tn,
           (tp + tn) / count(*) AS accuracy,
           list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM segments GROUP BY segment
"""

RANKING_METRICS = f"""{_SEGMENTS_CTE},
    levels AS (
        SELECT segment, scorer, score, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses
        FROM (SELECT *, unnest(['pages', 'rule']) AS scorer, unnest([pages, (pages > 10)::INT]) AS score FROM segments)
        GROUP BY ALL
    ),
    compared AS (
        SELECT segment, scorer, a.score, a.hits, a.misses, sum(b.misses * (sign(a.score - b.score) + 1) / 2) AS beaten,
               sum(b.hits) FILTER (b.score >= a.score) / sum(b.hits + b.misses) FILTER (b.score >= a.score) AS exactness
        FROM levels a JOIN levels b USING (segment, scorer) GROUP BY ALL
    )
    SELECT segment, scorer, sum(hits + misses)::BIGINT AS n, sum(hits)::BIGINT AS positives,
           sum(hits * beaten) / nullif(sum(hits) * sum(misses), 0) AS roc_auc,
           sum(hits * exactness) / nullif(sum(hits), 0) AS average_precision
    FROM compared GROUP BY segment, scorer
"""
