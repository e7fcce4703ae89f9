"""DuckDB SQL queries for the message tables."""

from tabulon.plans.common_sql import seeded_hash_sql

_MESSAGES_CTE = r"""
    WITH messages AS (
        SELECT message_id, v1 AS category, (v1 = 'spam')::INT AS label,
               concat(v2, ' ', unnamed_2, ' ', unnamed_3, ' ', unnamed_4) AS message,
               trim(lower(regexp_replace(message, '[^\pL\pN ]', '', 'g')), ' ') AS clean_text,
               row_number() OVER (ORDER BY message_id) AS place, count(*) OVER () AS n
        FROM text_messages
    )
"""

_TOKENS_CTE = f"""{_MESSAGES_CTE},
    pieces AS (
        SELECT message_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
        FROM (SELECT message_id, string_split(clean_text, ' ') AS words FROM messages)
    ),
    stop_words AS (SELECT word FROM word_forms WHERE is_stop),
    tokens AS (
        SELECT message_id, place, coalesce(lemma, token) AS base FROM pieces LEFT JOIN word_forms ON word = token
        WHERE token != '' AND token NOT IN (FROM stop_words) AND base NOT IN (FROM stop_words)
    ),
    vocabulary AS (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, min([message_id, place])))::INT AS token_id,
               base AS lemma, count(*) AS occurrences, count(DISTINCT message_id) AS messages
        FROM tokens GROUP BY base QUALIFY token_id < 3000
    )
"""

MESSAGE_INGEST = rf"""{_MESSAGES_CTE}
    SELECT message_id, category, label, regexp_replace(message, '[^\x00-\xff]', '?', 'g') AS message FROM messages
"""

MESSAGE_TOKENS = f"""{_TOKENS_CTE}
    SELECT message_id, clean_text, coalesce(string_agg(base, ' ' ORDER BY tokens.place), '') AS lemmas,
           count(base)::INT AS lemma_count
    FROM messages LEFT JOIN tokens USING (message_id) GROUP BY message_id, clean_text
"""

MESSAGE_VOCABULARY = f"{_TOKENS_CTE} FROM vocabulary"

MESSAGE_SEQUENCES = f"""{_TOKENS_CTE},
    encoded AS (
        SELECT message_id, list(token_id ORDER BY place) AS ids FROM tokens JOIN vocabulary ON lemma = base GROUP BY ALL
    )
    SELECT message_id, label, len(ids)::INT AS token_count, list_resize(ids, max(len(ids)) OVER (), 0) AS token_ids
    FROM encoded JOIN messages USING (message_id)
"""

MESSAGE_TRAINING_BATCHES = f"""{_MESSAGES_CTE},
    parted AS (
        SELECT *, CASE WHEN place <= 7 * n // 10 THEN 'train'
                       WHEN place <= 7 * n // 10 + 15 * n // 100 THEN 'validation' ELSE 'test' END AS split
        FROM messages
    )
    SELECT message_id, label, split,
           n / count(DISTINCT label) OVER () / count(*) OVER (PARTITION BY label) AS class_weight,
           (row_number() OVER own_split - 1) // 64 AS batch_id
    FROM parted
    WINDOW own_split AS (PARTITION BY split ORDER BY if(split = 'train', {seeded_hash_sql("message_id")}, ''), message_id)
"""

MESSAGE_DOWNSAMPLE = f"""{_MESSAGES_CTE}
    SELECT message_id, 'validation' AS split, label FROM messages WHERE place > 7 * n // 10
    UNION ALL
    SELECT message_id, 'train', label FROM messages WHERE place <= 7 * n // 10
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY {seeded_hash_sql("message_id")})
            <= least(sum(label) OVER (), sum(1 - label) OVER ())
"""
