"""Brute-force DuckDB SQL reference queries for the corpus jobs."""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    overlaps_found AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
    ),
    links AS (
        SELECT a, b FROM overlaps_found JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

URL_RULE_MATCHES = """
    WITH rules(decision, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ),
    parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path,
           max_by(domain || prefix, length(domain || prefix)) AS rule,
           max_by(decision, length(domain || prefix)) AS verdict
    FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    GROUP BY 1, 2, 3
"""

EXACT_NEIGHBOURS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x <> 0 FOR x IN embedding])
    ),
    pairs AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_distance(q.vector, v.vector) AS score
        FROM usable q JOIN usable v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
    FROM pairs QUALIFY rank <= 10
"""
