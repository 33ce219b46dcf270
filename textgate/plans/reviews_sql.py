"""DuckDB reference SQL for the review queries."""

from textgate.plans.inputs_sql import (
    FLAT_HITS_CTE,
    HITS_CTE,
    VERDICTS_CTE,
    LATEST_LABELS_CTE,
    LISTED_WORDS_CTE,
    LIST_HITS_CTE,
    STRINGS_CTE,
    contains_any_sql,
    lower,
)

EVALUATE_LABELS = f"""
WITH {LIST_HITS_CTE}, {FLAT_HITS_CTE}, {LATEST_LABELS_CTE},
reviewed AS MATERIALIZED (
    SELECT request_id, label FROM requests JOIN latest_labels USING (request_id) WHERE NOT unreadable
),
blocked(list_name, behaviour, request_id) AS (
    SELECT list_name, 'lower_deep', request_id FROM hits
    UNION SELECT list_name, 'lower_flat', request_id FROM lower_flat
    UNION SELECT list_name, 'exact_flat', request_id FROM exact_flat
),
trials AS (SELECT list_name, unnest(['exact_flat', 'lower_flat', 'lower_deep']) AS behaviour FROM word_lists)
SELECT list_name, behaviour, count(*) FILTER (label) AS true_blocks, count(*) FILTER (NOT label) AS false_blocks,
       (SELECT count(*) FROM reviewed WHERE label) - true_blocks AS misses,
       (SELECT count(*) FROM reviewed WHERE NOT label) - false_blocks AS true_passes
FROM trials LEFT JOIN blocked USING (list_name, behaviour) LEFT JOIN reviewed USING (request_id)
GROUP BY list_name, behaviour
"""

LABEL_MISMATCHES = f"""
WITH labelled AS MATERIALIZED (
    SELECT doc_id, toxic, {lower("text")} AS lowered FROM documents JOIN labels USING (doc_id)
)
SELECT doc_id, if(blocked, 'false_block', 'miss') AS kind
FROM (SELECT *, {contains_any_sql("lowered")} AS blocked FROM labelled) WHERE blocked <> coalesce(toxic = 1, false)
"""

BEHAVIOUR_MIGRATION = f"""
WITH {HITS_CTE}, {FLAT_HITS_CTE},
verdicts AS (
    SELECT request_id, prompt_id,
           request_id IN (SELECT request_id FROM exact_flat WHERE list_name = 'main') AS exact_flat,
           request_id IN (SELECT request_id FROM lower_flat WHERE list_name = 'main') AS lower_flat,
           request_id IN (SELECT request_id FROM hits) AS lower_deep
    FROM requests
)
FROM verdicts WHERE exact_flat <> lower_flat OR lower_flat <> lower_deep
"""

SUGGEST_WORDS = rf"""
WITH {HITS_CTE}, {LATEST_LABELS_CTE},
missed AS MATERIALIZED (FROM strings JOIN latest_labels USING (request_id) ANTI JOIN hits USING (request_id)),
counts AS (
    SELECT token, count(DISTINCT request_id) FILTER (label) AS abusive,
           count(DISTINCT request_id) FILTER (NOT label) AS harmless
    FROM (SELECT request_id, label, unnest(regexp_extract_all(lowered, '\p{{L}}+')) AS token FROM missed) GROUP BY token
),
odds AS (
    SELECT *, (abusive + 1) * (SELECT count(DISTINCT request_id) + 2 FROM missed WHERE NOT label) AS above,
           (harmless + 1) * (SELECT count(DISTINCT request_id) + 2 FROM missed WHERE label) AS below
    FROM counts
)
SELECT token, abusive, harmless, ln(above / below) AS weight FROM odds WHERE abusive >= 2 AND above >= 5 * below
"""

# Reference data for validating samples and scores: every request with its verdict and, if reviewed, its label.
LABELLED_VERDICTS = f"""
WITH {VERDICTS_CTE}, {LATEST_LABELS_CTE}
SELECT request_id, tenant_id, received, verdict, unreadable, label
FROM judged LEFT JOIN latest_labels USING (request_id)
"""

EXPORT_REVIEW_SUITES = f"""
WITH {LISTED_WORDS_CTE}, {STRINGS_CTE}, {LATEST_LABELS_CTE},
texts AS (SELECT request_id, string_agg(text, chr(10) ORDER BY id) AS text FROM strings GROUP BY ALL)
SELECT tenant_id, received::DATE AS day,
       (row_number() OVER (PARTITION BY tenant_id, day ORDER BY received, request_id) - 1)::INT AS sample_pos,
       request_id::VARCHAR AS sample_name, text, label AS should_block,
       (SELECT count(*) FROM listed WHERE list_name = 'main') AS word_count
FROM requests JOIN texts USING (request_id) JOIN latest_labels USING (request_id)
"""
