"""DuckDB reference SQL for the batch gate queries."""

from textgate.plans.inputs_sql import (
    FLAT_HITS_CTE,
    VERDICTS_CTE,
    LISTED_WORDS_CTE,
    POLICY_HITS_CTE,
    RESCREENED_VERDICTS_CTE,
    STRINGS_CTE,
    json_nodes_cte,
    lower,
    policy_hits,
)

GATE_REQUESTS = f"""
WITH {VERDICTS_CTE}
SELECT request_id, prompt_id, args, NOT unreadable AS readable, NOT is_rejected AS continue_processing,
       if(is_rejected, 'deny', NULL) AS code,
       if(is_rejected, 'Prompt not allowed', NULL) AS reason,
       if(is_rejected, 'A deny word was found in the prompt', NULL) AS description
FROM judged
"""

GATE_FORMS = f"""
WITH {LISTED_WORDS_CTE},
form_values AS MATERIALIZED (
    SELECT form_id, {lower("text")} AS lowered
    FROM (SELECT form_id, unnest(map_values(args)) AS text FROM form_requests)
),
hit AS (SELECT DISTINCT form_id, 'deny' AS code FROM form_values JOIN main ON contains(lowered, word))
SELECT form_id, code IS NULL AS continue_processing, code, if(code IS NULL, 'accepted', 'rejected') AS verdict
FROM form_requests LEFT JOIN hit USING (form_id)
"""

VALID_LINES_CTE = f"""{LISTED_WORDS_CTE}, {json_nodes_cte("request_lines", "line_id", "raw_line")},
fields AS (
    SELECT n.* FROM nodes n JOIN nodes top ON n.line_id = top.line_id AND n.parent = top.id
    WHERE top.parent IS NULL AND top.type = 'OBJECT'
),
sound AS (
    SELECT line_id, text AS prompt_id FROM fields
    WHERE key = 'prompt_id' AND type = 'VARCHAR'
      AND line_id NOT IN (SELECT line_id FROM fields WHERE key = 'args' AND type NOT IN ('OBJECT', 'NULL'))
)"""

GATE_REQUEST_FILES = rf"""
WITH RECURSIVE {VALID_LINES_CTE},
inside(line_id, id, text) AS (
    SELECT line_id, id, text FROM fields WHERE key = 'args'
    UNION ALL
    SELECT n.line_id, n.id, n.text FROM inside i JOIN nodes n ON n.line_id = i.line_id AND n.parent = i.id
),
strings AS MATERIALIZED (SELECT line_id, {lower("text")} AS lowered FROM inside)
SELECT line_id, file_name, prompt_id,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN line_id NOT IN (FROM readable) THEN 'unreadable'
            WHEN prompt_id IS NULL THEN 'invalid'
            WHEN line_id IN (SELECT line_id FROM strings JOIN main ON contains(lowered, word)) THEN 'rejected'
            ELSE 'accepted' END AS outcome
FROM request_lines LEFT JOIN sound USING (line_id)
"""


def _build_flat_gate_sql(behaviour: str) -> str:
    return f"""
WITH {LISTED_WORDS_CTE}, {STRINGS_CTE}, {FLAT_HITS_CTE},
blocked AS (SELECT request_id, arg_min(key, id) AS blocked_key FROM {behaviour} WHERE list_name = 'main' GROUP BY ALL)
SELECT request_id, NOT unreadable AND blocked_key IS NULL AS continue_processing, blocked_key
FROM requests LEFT JOIN blocked USING (request_id)
"""


GATE_EXACT_FLAT = _build_flat_gate_sql("exact_flat")

GATE_LOWER_FLAT = _build_flat_gate_sql("lower_flat")

_FLAGS_CTE = """
flags AS (
    SELECT request_id, list(policy_id ORDER BY policy_id) AS ids
    FROM policy_hits WHERE policy_mode = 'permissive' GROUP BY ALL
)"""

GATE_BY_POLICIES = f"""
WITH {POLICY_HITS_CTE}, {_FLAGS_CTE}
SELECT request_id, policy_id AS blocked_by, coalesce(ids, []) AS flagged_by,
       'Pre prompting fetch blocked by plugin ' || policy_name
           || ': deny - Prompt not allowed (A deny word was found in the prompt)' AS message
FROM requests LEFT JOIN blocks USING (request_id) LEFT JOIN flags USING (request_id)
"""

_MIXED_HITS_SUBQUERY = f"""(
    WITH listed AS (SELECT policy_id AS list_name, spelling, word FROM policy_words), {FLAT_HITS_CTE}
    SELECT request_id, policy_id FROM deep_hits
    WHERE policy_name NOT IN ('house_rules', 'slang_trial', 'worst_words', 'brand_watch')
    UNION SELECT request_id, policy_id FROM lower_flat JOIN gate_policies ON list_name = policy_id
    WHERE policy_name IN ('house_rules', 'slang_trial')
    UNION SELECT request_id, policy_id FROM exact_flat JOIN gate_policies ON list_name = policy_id
    WHERE policy_name IN ('worst_words', 'brand_watch')
)"""

GATE_MIXED_POLICIES = f"""
WITH {STRINGS_CTE}, {policy_hits(word_hits=_MIXED_HITS_SUBQUERY, chosen="policy_name <> 'incident'")}, {_FLAGS_CTE}
SELECT request_id, policy_id AS blocked_by, coalesce(ids, []) AS flagged_by
FROM requests LEFT JOIN blocks USING (request_id) LEFT JOIN flags USING (request_id)
"""

UPSERT_DAILY_VERDICTS = f"""
WITH {VERDICTS_CTE}
SELECT received::DATE AS day, count(*) AS requests, count(*) FILTER (is_rejected) AS rejected,
       count(*) FILTER (logged::DATE > received::DATE) AS late
FROM judged GROUP BY ALL
"""

RESCREEN_AFTER_LIST_CHANGE = f"""
WITH {VERDICTS_CTE}, {RESCREENED_VERDICTS_CTE}
SELECT request_id, tenant_id, if(is_rejected, 'released', 'quarantined') AS change
FROM rejudged WHERE is_rejected <> is_rejected_later
"""

SETTLE_QUARANTINE = f"""
WITH {VERDICTS_CTE},
wishes AS (SELECT *, coalesce(should_block, false) AS wanted FROM review_labels JOIN judged USING (request_id))
SELECT review_id, request_id, make_timestamp(epoch_us(reviewed_at)) AS reviewed_at,
       if(wanted, 'quarantined', 'released') AS change
FROM wishes
QUALIFY wanted <> coalesce(lag(wanted) OVER (PARTITION BY request_id ORDER BY reviewed_at, review_id), is_rejected)
"""
