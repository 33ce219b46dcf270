"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from textgate.plans.feeds_sql import DATED_HITS_CTE
from textgate.plans.gates_sql import VALID_LINES_CTE
from textgate.plans.inputs_sql import (
    EDITS_CTE,
    VERDICTS_CTE,
    LATEST_LABELS_CTE,
    LISTED_WORDS_CTE,
    POLICY_HITS_CTE,
    RESCREENED_VERDICTS_CTE,
    lower,
)

GATE_REQUEST_STREAM = f"WITH {VERDICTS_CTE} SELECT request_id, received AS received_at, tenant_id, verdict FROM judged"

_BLOCKING_PHRASES_CTE = f"""{DATED_HITS_CTE},
in_time AS MATERIALIZED (SELECT hits.* FROM hits JOIN requests USING (request_id) WHERE since <= received),
blamed AS (SELECT request_id, first(pattern ORDER BY since, pattern) AS phrase FROM in_time GROUP BY request_id)"""

STREAM_FEED_GATE = f"""
WITH {_BLOCKING_PHRASES_CTE}
SELECT request_id, if(unreadable OR phrase IS NOT NULL, 'rejected', 'accepted') AS verdict, phrase
FROM requests LEFT JOIN blamed USING (request_id)
"""

RETIRE_FEED_PHRASES = f"""
WITH {_BLOCKING_PHRASES_CTE}, {LATEST_LABELS_CTE},
retired AS MATERIALIZED (
    SELECT phrase FROM blamed JOIN latest_labels USING (request_id)
    GROUP BY phrase HAVING count(*) FILTER (NOT label) > count(*) FILTER (label)
),
blamed_next AS (
    SELECT request_id, first(pattern ORDER BY since, pattern) AS phrase
    FROM in_time WHERE pattern NOT IN (FROM retired) GROUP BY request_id
)
SELECT request_id, b.phrase AS retired_phrase, if(n.phrase IS NULL, 'accepted', 'rejected') AS verdict, n.phrase
FROM blamed b LEFT JOIN blamed_next n USING (request_id) WHERE b.phrase IN (FROM retired)
"""

RESTART_WITH_NEW_LIST = f"""
WITH {VERDICTS_CTE}, {RESCREENED_VERDICTS_CTE}
SELECT request_id, if(logged < '2025-03-15', 'main', 'candidate') AS list_name,
       if(if(logged < '2025-03-15', is_rejected, is_rejected_later), 'rejected', 'accepted') AS verdict
FROM rejudged
"""

POLICY_GATE_STREAM = f"""
WITH {POLICY_HITS_CTE}
SELECT request_id, policy_id AS blocked_by,
       (SELECT count(*) FROM policy_hits WHERE request_id = r.request_id AND policy_mode = 'permissive') AS flags
FROM requests r LEFT JOIN blocks USING (request_id)
"""

STREAM_HOURLY_BLOCKS = f"""
WITH {VERDICTS_CTE}
SELECT tenant_id, date_trunc('hour', received) AS hour_start, count(*) AS requests,
       count(*) FILTER (is_rejected) AS rejected
FROM judged WHERE logged <= received + INTERVAL 1 HOUR GROUP BY ALL
"""

STREAM_USER_STRIKES = f"""
WITH {VERDICTS_CTE}
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS strikes, request_id AS third_request_id, received AS third_at
FROM judged WHERE is_rejected AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received, request_id) = 3
"""

STREAM_REJECTION_BURSTS = f"""
WITH {VERDICTS_CTE},
rejections AS (SELECT user_id, received FROM judged WHERE is_rejected AND user_id IS NOT NULL),
openings AS (
    SELECT DISTINCT user_id, received AS first_at FROM rejections r
    WHERE NOT EXISTS (
        FROM rejections
        WHERE user_id = r.user_id AND received < r.received AND received >= r.received - INTERVAL 10 MINUTES
    )
)
SELECT r.user_id, first_at, max(received) AS last_at, count(*) AS rejected
FROM rejections r ASOF JOIN openings o ON r.user_id = o.user_id AND received >= first_at
GROUP BY ALL HAVING count(*) >= 2
"""

STREAM_REVIEW_OUTCOMES = f"""
WITH {VERDICTS_CTE}
SELECT review_id, request_id,
       if(coalesce(should_block, false), if(is_rejected, 'true_block', 'miss'),
          if(is_rejected, 'false_block', 'true_pass')) AS outcome
FROM review_labels JOIN judged USING (request_id)
WHERE make_timestamp(epoch_us(reviewed_at)) BETWEEN received AND received + INTERVAL 48 HOURS
"""

STREAM_LIST_EDITS = f"""
WITH {LISTED_WORDS_CTE}, {EDITS_CTE}
SELECT list_name, word, edit_id FROM edits
QUALIFY row_number() OVER (PARTITION BY list_name, word ORDER BY edited DESC NULLS LAST, edit_id DESC) = 1 AND in_force
"""

STREAM_LATENCY_MONITOR = """
WITH timings AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, make_timestamp(epoch_us(measured_at))) AS latest_start,
           unnest([0, 6, 12, 18]) AS hours_back
    FROM hook_timings WHERE isfinite(elapsed_us)
)
SELECT cpu, impl, latest_start - to_hours(hours_back) AS window_start, count(*) AS calls, avg(elapsed_us) AS mean_us,
       max(elapsed_us) AS max_us, count(*) FILTER (elapsed_us > 100) AS slow_calls
FROM timings GROUP BY ALL
"""

GATE_INBOX_STREAM = rf"""
WITH {VALID_LINES_CTE},
direct AS MATERIALIZED (
    SELECT n.*, {lower("n.text")} AS lowered
    FROM fields f JOIN nodes n ON n.line_id = f.line_id AND n.parent = f.id
    WHERE f.key = 'args' AND f.line_id IN (SELECT line_id FROM sound)
),
words AS (FROM listed WHERE list_name = 'main'),
hit AS (
    SELECT line_id, 'lower_flat' AS behaviour, id, key FROM direct JOIN words ON contains(lowered, word)
    UNION ALL SELECT line_id, 'exact_flat', id, key FROM direct JOIN words ON contains(text, spelling)
    UNION ALL SELECT d.line_id, 'exact_flat', d.id, d.key
    FROM direct d JOIN nodes m ON m.line_id = d.line_id AND m.parent = d.id
    JOIN words ON spelling = if(d.type = 'ARRAY', m.text, m.key)
),
blocked AS (SELECT line_id, behaviour, arg_min(key, id) AS blocked_key FROM hit GROUP BY ALL)
SELECT line_id, behaviour,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN line_id NOT IN (FROM readable) THEN 'unreadable'
            WHEN line_id NOT IN (SELECT line_id FROM sound) THEN 'invalid'
            WHEN blocked_key IS NOT NULL THEN 'rejected'
            ELSE 'accepted' END AS outcome,
       blocked_key
FROM (SELECT *, unnest(['lower_flat', 'exact_flat']) AS behaviour FROM request_lines)
LEFT JOIN blocked USING (line_id, behaviour)
"""
