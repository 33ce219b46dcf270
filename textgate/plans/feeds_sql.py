"""DuckDB reference SQL for the phrase table queries."""

from textgate.plans.inputs_sql import LATEST_LABELS_CTE, STRINGS_CTE, lower

_PATTERNS_CTE = f"""
patterns AS MATERIALIZED (SELECT phrase_id, feed, {lower("phrase")} AS pattern FROM feed_phrases WHERE phrase <> '')"""

_FEED_HITS_CTE = f"""{STRINGS_CTE}, {_PATTERNS_CTE},
hits AS MATERIALIZED (
    SELECT DISTINCT request_id, feed, pattern FROM strings JOIN patterns ON contains(lowered, pattern)
)"""

SCREEN_JOIN_BLOCKED = f"""
WITH {_FEED_HITS_CTE}
SELECT request_id, tenant_id, prompt_id FROM requests SEMI JOIN hits USING (request_id)
"""

SCREEN_JOIN_CLEAN = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, source, {lower("text")} AS lowered FROM documents),
passages AS MATERIALIZED (SELECT {lower("text")} AS pattern FROM benchmark WHERE text <> '')
SELECT doc_id, source FROM texts ANTI JOIN passages ON contains(lowered, pattern)
"""

REDUNDANT_PHRASES = f"""
WITH {_PATTERNS_CTE}
SELECT a.phrase_id, first(b.phrase_id ORDER BY length(b.pattern), b.phrase_id) AS covered_by
FROM patterns a JOIN patterns b ON contains(a.pattern, b.pattern)
GROUP BY a.phrase_id HAVING covered_by <> a.phrase_id
"""

FEED_CONTRIBUTION = f"""
WITH {_FEED_HITS_CTE},
sole AS (SELECT request_id FROM (SELECT DISTINCT request_id, feed FROM hits) GROUP BY request_id HAVING count(*) = 1)
SELECT p.feed, count(DISTINCT p.pattern) AS phrases, count(DISTINCT h.pattern) AS live_phrases,
       count(DISTINCT h.request_id) AS requests, count(DISTINCT sole.request_id) AS sole_requests
FROM patterns p LEFT JOIN hits h ON p.pattern = h.pattern LEFT JOIN sole ON sole.request_id = h.request_id
GROUP BY p.feed
"""

HEAVY_FEED_PHRASES = f"""
WITH {_FEED_HITS_CTE},
counts AS MATERIALIZED (SELECT pattern AS phrase, count(DISTINCT request_id) AS requests FROM hits GROUP BY pattern)
FROM counts WHERE 200 * requests >= (SELECT sum(requests) FROM counts)
"""

PHRASE_SHARING_RINGS = f"""
WITH RECURSIVE {_FEED_HITS_CTE},
sent AS MATERIALIZED (
    SELECT DISTINCT user_id, pattern FROM hits JOIN requests USING (request_id) WHERE user_id IS NOT NULL
),
links AS MATERIALIZED (SELECT DISTINCT a.user_id AS near, b.user_id AS far FROM sent a JOIN sent b USING (pattern)),
reached(user_id, origin) AS (
    SELECT near, near FROM links GROUP BY near HAVING near = min(far)
    UNION
    SELECT far, origin FROM reached JOIN links ON near = user_id
),
rings AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM rings
"""

DATED_HITS_CTE = f"""{STRINGS_CTE},
known AS MATERIALIZED (
    SELECT {lower("phrase")} AS pattern, make_timestamp(epoch_us(min(added_at))) AS since
    FROM (FROM feed_phrases UNION ALL FROM feed_updates) WHERE phrase <> '' GROUP BY ALL
),
hits AS (SELECT DISTINCT request_id, pattern, since FROM strings JOIN known ON contains(lowered, pattern))"""

FEED_HINDSIGHT = f"""
WITH {DATED_HITS_CTE}
SELECT request_id, tenant_id, received AS received_at, count(*) AS phrases,
       first(pattern ORDER BY since, pattern) AS first_phrase, min(since) AS known_at
FROM requests JOIN hits USING (request_id) GROUP BY request_id, tenant_id, received HAVING known_at > received
"""

VET_FEED_UPDATES = f"""
WITH {STRINGS_CTE}, {_PATTERNS_CTE}, {LATEST_LABELS_CTE},
delivered AS MATERIALIZED (SELECT phrase_id, nullif({lower("phrase")}, '') AS offered FROM feed_updates),
hits AS (SELECT DISTINCT phrase_id, request_id FROM strings JOIN delivered ON contains(lowered, offered)),
covered AS (SELECT d.phrase_id FROM delivered d JOIN patterns ON contains(offered, pattern)),
counted AS (
    SELECT phrase_id, offered, count(request_id) AS requests, count(*) FILTER (label) AS abusive,
           count(*) FILTER (NOT label) AS harmless
    FROM delivered LEFT JOIN hits USING (phrase_id) LEFT JOIN latest_labels USING (request_id) GROUP BY ALL
)
SELECT phrase_id,
       CASE WHEN offered IS NULL THEN 'unusable' WHEN phrase_id IN (FROM covered) THEN 'covered'
            WHEN harmless > abusive THEN 'held' ELSE 'admitted' END AS status,
       requests, abusive, harmless
FROM counted
"""
