"""DuckDB SQL reference implementations of the traffic queries."""

from textgate.plans.inputs_sql import (
    HITS_CTE,
    VERDICTS_CTE,
    JSON_POINTERS_CTE,
    STRINGS_CTE,
)

PAYLOAD_SHAPE_PROFILE = f"""
WITH RECURSIVE {STRINGS_CTE}, {JSON_POINTERS_CTE},
located AS (FROM strings JOIN places USING (request_id, id))
SELECT prompt_id, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (r.unreadable) AS unreadable,
       count(text) AS strings, coalesce(sum(length(text)), 0)::BIGINT AS chars,
       count(*) FILTER (NOT (in_object AND depth = 1)) AS hidden_strings, max(depth) AS max_depth
FROM requests r LEFT JOIN located USING (request_id) GROUP BY prompt_id
"""

DAILY_BLOCK_RATES = f"""
WITH {VERDICTS_CTE}
SELECT ['tenant_day', 'tenant', 'day', 'all'][grouping(tenant_id, day) + 1] AS level, tenant_id, day,
       count(*) AS requests, count(*) FILTER (is_rejected) AS rejected,
       count(DISTINCT user_id) FILTER (is_rejected) AS rejected_users, avg(is_rejected::INT) AS block_rate
FROM (SELECT *, received::DATE AS day FROM judged) GROUP BY CUBE (tenant_id, day) HAVING count(*) > 0
"""

TOP_WORDS_PER_TENANT = f"""
WITH {HITS_CTE}
SELECT tenant_id, (row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, word))::INT AS place, word,
       count(*) AS requests
FROM hits JOIN requests USING (request_id) GROUP BY tenant_id, word QUALIFY place <= 5
"""

BLOCK_SPIKES = f"""
WITH {VERDICTS_CTE},
hours AS (
    SELECT date_trunc('hour', received) AS hour_start, count(*) AS requests, count(*) FILTER (is_rejected) AS rejected
    FROM judged GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(rejected) OVER day_before, 0) AS earlier FROM hours
    WINDOW day_before AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT hour_start, requests, rejected, earlier / 24 AS baseline FROM compared
WHERE rejected >= 5 AND 8 * rejected > earlier AND hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOURS
"""

# Exact values of the counts that approx_rejected_users estimates.
EXACT_REJECTED_USERS = f"""
WITH {VERDICTS_CTE},
rejections AS (SELECT tenant_id, received::DATE AS day, user_id FROM judged WHERE is_rejected AND user_id IS NOT NULL)
SELECT tenant_id, day, count(*) AS rejected, count(DISTINCT user_id) AS users_day,
       (SELECT count(DISTINCT user_id) FROM rejections w
        WHERE w.tenant_id IS NOT DISTINCT FROM r.tenant_id AND w.day BETWEEN r.day - 6 AND r.day) AS users_week
FROM rejections r GROUP BY tenant_id, day
"""

REPEAT_OFFENDERS = f"""
WITH {VERDICTS_CTE},
levels AS (
    SELECT a.user_id, a.request_id, a.received, count(*) AS level
    FROM judged a JOIN judged b
      ON a.user_id = b.user_id AND b.received > a.received - INTERVAL 24 HOURS AND b.received <= a.received
    WHERE a.is_rejected AND b.is_rejected GROUP BY ALL
),
peaks AS (
    SELECT user_id, max(level) AS peak, first(received ORDER BY level DESC, received) AS peak_at
    FROM levels GROUP BY user_id
)
SELECT user_id, count(*) AS requests, count(*) FILTER (is_rejected) AS rejected, peak, peak_at
FROM judged JOIN peaks USING (user_id) WHERE peak >= 3 GROUP BY ALL
"""

RETRIES_AFTER_BLOCK = f"""
WITH {VERDICTS_CTE}
SELECT a.request_id, user_id, b.request_id AS retry_id, epoch_us(b.received) - epoch_us(a.received) AS gap_us
FROM judged a JOIN judged b USING (user_id, prompt_id)
WHERE a.is_rejected AND NOT b.is_rejected AND b.received > a.received AND b.received <= a.received + INTERVAL 10 MINUTES
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY b.received, b.request_id) = 1
"""
