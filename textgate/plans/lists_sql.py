"""DuckDB reference SQL for the word list and policy queries."""

from textgate.plans.inputs_sql import (
    EDITS_CTE,
    HITS_CTE,
    LATEST_LABELS_CTE,
    LISTED_WORDS_CTE,
    LIST_HITS_CTE,
    POLICY_HITS_CTE,
    STRINGS_CTE,
    policy_hits,
)

CHECK_WORD_LISTS = f"""
WITH {LISTED_WORDS_CTE},
usable AS (SELECT list_name, count(*) AS n, count(DISTINCT word) AS different FROM listed GROUP BY list_name)
SELECT list_name, coalesce(len(words), 0) AS entries,
       coalesce(len([word FOR word IN words IF word IS NULL]), 0) AS null_words,
       coalesce(len([word FOR word IN words IF word = '']), 0) AS empty_words,
       coalesce(n - different, 0) AS repeats, coalesce(different, 0) AS patterns,
       words IS NOT NULL AND null_words + empty_words = 0 AS valid
FROM word_lists LEFT JOIN usable USING (list_name)
"""

LIST_HISTORY = f"""
WITH {LISTED_WORDS_CTE}, {EDITS_CTE},
deciding AS (FROM edits QUALIFY row_number() OVER (PARTITION BY list_name, word, edited ORDER BY edit_id DESC) = 1),
turns AS (
    FROM deciding WINDOW in_time AS (PARTITION BY list_name, word ORDER BY edited NULLS FIRST)
    QUALIFY in_force <> lag(in_force, 1, false) OVER in_time
)
SELECT list_name, word, ((row_number() OVER in_time + 1) // 2)::INT AS period_no, edited AS valid_from,
       lead(edited) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY list_name, word ORDER BY edited NULLS FIRST)
QUALIFY in_force
"""

SCREEN_AS_OF = f"""
WITH {LISTED_WORDS_CTE}, {STRINGS_CTE}, {EDITS_CTE},
states AS (
    SELECT request_id, in_force
    FROM strings JOIN edits ON list_name = 'main' AND contains(lowered, word) JOIN requests USING (request_id)
    WHERE edited IS NULL OR edited <= received
    QUALIFY row_number() OVER (PARTITION BY request_id, word ORDER BY edited DESC NULLS LAST, edit_id DESC) = 1
)
SELECT request_id,
       if(unreadable OR request_id IN (SELECT request_id FROM states WHERE in_force), 'rejected', 'accepted') AS verdict
FROM requests
"""

LIST_CHANGE_IMPACT = f"""
WITH {LISTED_WORDS_CTE}, {STRINGS_CTE},
both_lists AS MATERIALIZED (SELECT DISTINCT list_name, word FROM listed WHERE list_name IN ('main', 'candidate')),
changed AS (SELECT word, min(list_name) AS holder FROM both_lists GROUP BY word HAVING count(*) = 1),
hits AS (SELECT DISTINCT request_id, list_name, word FROM strings JOIN both_lists ON contains(lowered, word)),
effects AS (
    SELECT request_id, word, tenant_id, count(DISTINCT list_name) OVER (PARTITION BY request_id) = 1 AS flips
    FROM hits JOIN requests USING (request_id)
)
SELECT word, if(holder = 'candidate', 'added', 'dropped') AS change, count(request_id) AS requests,
       count(*) FILTER (flips) AS flipped, count(DISTINCT tenant_id) FILTER (flips) AS tenants
FROM changed LEFT JOIN effects USING (word) GROUP BY ALL
"""

LIST_OVERLAP = f"""
WITH {LIST_HITS_CTE},
holdings AS (
    SELECT list_name,
           coalesce((SELECT list(DISTINCT word) FROM listed WHERE list_name = l.list_name), []) AS patterns,
           coalesce((SELECT list(DISTINCT request_id) FROM hits WHERE list_name = l.list_name), []) AS caught
    FROM word_lists l
)
SELECT a.list_name AS list_a, b.list_name AS list_b, len(list_intersect(a.patterns, b.patterns)) AS shared_words,
       len(a.caught) AS hit_a, len(b.caught) AS hit_b, len(list_intersect(a.caught, b.caught)) AS hit_both
FROM holdings a JOIN holdings b ON a.list_name < b.list_name
"""

WORD_SCORECARD = f"""
WITH {HITS_CTE}, {LATEST_LABELS_CTE},
detailed AS (
    SELECT word, received, label, count(*) OVER (PARTITION BY request_id) = 1 AS sole
    FROM hits JOIN requests USING (request_id) LEFT JOIN latest_labels USING (request_id)
)
SELECT word, count(received) AS requests, count(*) FILTER (sole) AS sole_requests, max(received) AS last_hit_at,
       count(label) AS reviewed, count(*) FILTER (label) / nullif(count(label), 0) AS confirmed_share
FROM main LEFT JOIN detailed USING (word) GROUP BY word
"""

WORD_COOCCURRENCE = f"""
WITH {HITS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM hits)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS requests, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.request_id = b.request_id AND a.word < b.word
GROUP BY a.word, b.word, a.n, b.n
"""

GREEDY_SHORT_LIST = f"""
WITH RECURSIVE {HITS_CTE},
caught AS MATERIALIZED (SELECT request_id, list(word) AS words FROM hits GROUP BY request_id),
steps(step, word, gained, covered, picked) AS (
    SELECT 0, '', 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL (
        SELECT step + 1, h.word, count(*), covered + count(*), list_append(picked, h.word)
        FROM steps JOIN caught ON NOT list_has_any(words, picked) JOIN hits h USING (request_id)
        WHERE 10 * covered < 9 * (SELECT count(*) FROM caught)
        GROUP BY step, h.word, covered, picked ORDER BY count(*) DESC, h.word LIMIT 1
    )
)
SELECT step, word, gained, covered FROM steps WHERE step > 0
"""

PRUNE_LIST_BY_LABELS = f"""
WITH RECURSIVE {HITS_CTE}, {LATEST_LABELS_CTE},
reviewed AS MATERIALIZED (
    SELECT request_id, label, list(word) FILTER (word IS NOT NULL) AS words, count(word) > 0 AS hit
    FROM requests JOIN latest_labels USING (request_id) LEFT JOIN hits USING (request_id) GROUP BY ALL
),
steps(step, word, saved, errors, removed) AS (
    SELECT 0, '', 0::BIGINT, count(*) FILTER (hit <> label), []::VARCHAR[] FROM reviewed
    UNION ALL (
        SELECT step + 1, h.word, sum(if(label, -1, 1))::BIGINT AS fall, errors - fall, list_append(removed, h.word)
        FROM reviewed JOIN hits h USING (request_id)
        JOIN steps ON NOT list_contains(removed, h.word) AND list_has_all(list_append(removed, h.word), words)
        GROUP BY step, h.word, errors, removed HAVING fall > 0 ORDER BY fall DESC, h.word LIMIT 1
    )
)
SELECT step, word, saved, errors FROM steps WHERE step > 0
"""

CHECK_POLICIES = """
WITH scopes AS (SELECT policy_id, unnest(conditions) AS c FROM gate_policies),
named(policy_id, kind, value) AS (
    SELECT policy_id, 'prompt', unnest(c.prompts) FROM scopes
    UNION ALL SELECT policy_id, 'server', unnest(c.server_ids) FROM scopes
    UNION ALL SELECT policy_id, 'tenant', unnest(c.tenant_ids) FROM scopes
),
seen(kind, value) AS (
    SELECT unnest(['prompt', 'server', 'tenant']), unnest([prompt_id, server_id, tenant_id]) FROM prompt_requests
)
SELECT policy_id, 'unknown_mode' AS problem FROM gate_policies
WHERE coalesce(policy_mode, '') NOT IN ('enforce', 'permissive', 'disabled')
UNION SELECT policy_id, 'no_priority' FROM gate_policies WHERE priority IS NULL
UNION SELECT a.policy_id, 'repeated_name' FROM gate_policies a JOIN gate_policies b USING (policy_name)
WHERE a.policy_id <> b.policy_id
UNION SELECT policy_id, 'bad_words' FROM gate_policies
WHERE config.words IS NULL OR len([word FOR word IN config.words IF coalesce(word, '') = '']) > 0
UNION SELECT policy_id, 'no_words' FROM gate_policies WHERE len(config.words) = 0
UNION SELECT policy_id, 'unseen_scope' FROM named ANTI JOIN seen USING (kind, value) WHERE value IS NOT NULL
UNION SELECT policy_id, 'unseen_route'
FROM gate_policies JOIN gate_routes ON list_contains(plugins, policy_name) ANTI JOIN prompt_requests USING (route_path)
"""

POLICY_EFFECTS = f"""
WITH {POLICY_HITS_CTE},
alone AS (
    FROM policy_hits h WHERE NOT EXISTS (
        FROM policy_hits o
        WHERE o.request_id = h.request_id AND o.policy_id <> h.policy_id AND o.policy_mode = 'enforce'
    )
)
SELECT policy_id,
       (SELECT count(*) FROM applying WHERE policy_id = p.policy_id) AS applied,
       (SELECT count(*) FROM policy_hits WHERE policy_id = p.policy_id) AS hit,
       (SELECT count(*) FROM blocks WHERE policy_id = p.policy_id) AS blocked,
       (SELECT count(*) FROM alone WHERE policy_id = p.policy_id) AS hit_alone
FROM gate_policies p
"""

UNPROTECTED_TRAFFIC = f"""
WITH {POLICY_HITS_CTE},
protected AS (SELECT request_id FROM applying SEMI JOIN policy_words USING (policy_id) WHERE policy_mode = 'enforce')
SELECT route_path, tenant_id, count(*) AS requests, count(*) FILTER (request_id NOT IN (FROM protected)) AS unprotected
FROM requests GROUP BY route_path, tenant_id HAVING unprotected > 0
"""

POLICY_CHANGE_IMPACT = f"""
WITH {STRINGS_CTE},
at_present AS (WITH {policy_hits("gate")} SELECT request_id, policy_name AS old_policy FROM blocks),
proposed AS (WITH {policy_hits("candidate")} SELECT request_id, policy_name AS new_policy FROM blocks)
SELECT request_id, tenant_id, route_path, old_policy, new_policy,
       CASE WHEN old_policy IS NULL THEN 'quarantined' WHEN new_policy IS NULL THEN 'released'
            ELSE 'reassigned' END AS change
FROM requests LEFT JOIN at_present USING (request_id) LEFT JOIN proposed USING (request_id)
WHERE old_policy IS DISTINCT FROM new_policy
"""
