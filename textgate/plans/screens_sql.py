"""DuckDB reference SQL for the screening queries."""

from textgate.plans.inputs import CHAT_WORDS, INSULTS, LICENCE_NOTICES
from textgate.plans.inputs_sql import (
    FLAT_HITS_CTE,
    HITS_CTE,
    VERDICTS_CTE,
    LISTED_WORDS_CTE,
    JSON_POINTERS_CTE,
    STRINGS_CTE,
    contains_any_sql,
    lower,
)

_FORM_VALUES_CTE = f"""
form_values AS MATERIALIZED (
    SELECT form_id, entry.key AS arg_name, {lower("entry.value")} AS lowered
    FROM (SELECT form_id, unnest(map_entries(args)) AS entry FROM form_requests)
)"""

_CHAT_STRINGS_CTE = """
turns AS (SELECT chat_id, unnest(args.messages) AS m FROM chat_requests),
calls AS (SELECT chat_id, unnest(m.tool_calls) AS c FROM turns),
chat_strings(chat_id, place, field, text) AS (
    SELECT chat_id, 1, 'user_text', args.user_text FROM chat_requests
    UNION ALL SELECT chat_id, 2, 'system_text', args.system_text FROM chat_requests
    UNION ALL SELECT chat_id, 3, 'stop_words', unnest(args.stop_words) FROM chat_requests
    UNION ALL SELECT chat_id, 4, 'slots', unnest(map_values(args.slots)) FROM chat_requests
    UNION ALL SELECT chat_id, 5, 'examples', unnest(flatten(args.examples)) FROM chat_requests
    UNION ALL SELECT chat_id, 6, 'messages', unnest([m.speaker, m.body]) FROM turns
    UNION ALL SELECT chat_id, 6, 'messages', c.tool FROM calls
    UNION ALL SELECT chat_id, 6, 'messages', unnest(map_values(c.params)) FROM calls
)"""

_CHAT_HITS_CTE = f"""{LISTED_WORDS_CTE}, {_CHAT_STRINGS_CTE},
chat_lowered AS MATERIALIZED (SELECT *, {lower("text")} AS lowered FROM chat_strings),
chat_hits AS MATERIALIZED (
    SELECT DISTINCT chat_id, place, field FROM chat_lowered JOIN main ON contains(lowered, word)
)"""

_TEXTS_CTE = (
    f"texts AS MATERIALIZED (SELECT *, {lower('text')} AS lowered FROM documents)"
)

SCREEN_TEXT = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, {contains_any_sql("lowered", INSULTS + LICENCE_NOTICES)} AS blocked,
       {contains_any_sql("text", INSULTS + LICENCE_NOTICES)} AS blocked_exact_case
FROM texts
"""

SCREEN_COLUMNS = f"""
WITH lowered AS MATERIALIZED (SELECT page_id, url, {lower("url")} AS address, {lower("html")} AS markup FROM pages)
SELECT page_id, url FROM lowered WHERE NOT {contains_any_sql("address")} AND NOT {contains_any_sql("markup")}
"""

SCREEN_FIELDS = f"""
WITH {LISTED_WORDS_CTE}, {_FORM_VALUES_CTE},
hit AS (SELECT DISTINCT form_id, arg_name FROM form_values JOIN main ON contains(lowered, word))
SELECT form_id, count(arg_name) > 0 AS blocked, count(arg_name) AS hit_fields
FROM form_requests LEFT JOIN hit USING (form_id) GROUP BY form_id
"""

SCREEN_NESTED = f"""
WITH {_CHAT_HITS_CTE}
SELECT chat_id, chat_id IN (SELECT chat_id FROM chat_hits) AS blocked_deep,
       chat_id IN (SELECT chat_id FROM chat_hits WHERE place <= 2) AS blocked_flat
FROM chat_requests
"""

SCREEN_CUSTOM_PREDICATE = f"""
WITH {_CHAT_STRINGS_CTE}
SELECT chat_id, count(*) FILTER (length(text) > 200) > 0 AS matched_deep,
       count(*) FILTER (length(text) > 200 AND place <= 2) > 0 AS matched_flat
FROM chat_strings GROUP BY chat_id
"""

SCREEN_EXACT_CASE = f"""
WITH {LISTED_WORDS_CTE},
found AS (
    SELECT chat_id, min(CASE WHEN contains(args.user_text, spelling) THEN 1
                             WHEN contains(args.system_text, spelling) THEN 2
                             WHEN list_contains(args.stop_words, spelling) THEN 3
                             WHEN map_contains(args.slots, spelling) THEN 4 END) AS place
    FROM chat_requests LEFT JOIN listed ON list_name = 'main' GROUP BY chat_id
)
SELECT chat_id, place IS NULL AS continue_processing,
       ['user_text', 'system_text', 'stop_words', 'slots'][place] AS blocked_key
FROM found
"""

SCREEN_JSON = f"WITH {VERDICTS_CTE} SELECT request_id, NOT unreadable AS readable, is_rejected AS blocked FROM judged"

SCREEN_JSON_FAIL_OPEN = f"""
WITH {LISTED_WORDS_CTE}, {STRINGS_CTE}
SELECT request_id, NOT unreadable AS readable FROM requests
WHERE request_id NOT IN (SELECT request_id FROM strings JOIN listed ON list_name = 'large' AND contains(lowered, word))
"""

SCREEN_SQL = f"""
WITH {_TEXTS_CTE}
SELECT source, lang, count(*) AS documents, count(*) FILTER ({contains_any_sql("lowered")}) AS blocked,
       blocked / count(*) AS block_rate
FROM texts GROUP BY source, lang
"""

SCREEN_SQL_PAYLOADS = f"""
SELECT 'form' AS source, form_id AS record_id, blocked AS blocked_deep, blocked AS blocked_flat FROM ({SCREEN_FIELDS})
UNION ALL SELECT 'chat', * FROM ({SCREEN_NESTED})
UNION ALL (
    WITH {VERDICTS_CTE}, {FLAT_HITS_CTE}
    SELECT 'log', request_id, is_rejected,
           unreadable OR request_id IN (SELECT request_id FROM lower_flat WHERE list_name = 'main')
    FROM judged
)
"""

SCREEN_CONVERSATIONS = f"""
WITH turns AS (SELECT *, {contains_any_sql(lower("text"), [word.lower() for word in CHAT_WORDS])} AS hit FROM conversations)
SELECT conv_id, count(*) AS turns, count(*) FILTER (hit) AS hit_turns, bool_or(hit) AS blocked,
       min(turn) FILTER (hit) AS first_hit_turn
FROM turns GROUP BY conv_id
"""

LIST_MATRIX = f"""
WITH {LISTED_WORDS_CTE}, {_FORM_VALUES_CTE},
hit AS (SELECT DISTINCT form_id, list_name, true AS found FROM form_values JOIN listed ON contains(lowered, word)),
trials AS (SELECT form_id, unnest((SELECT list(list_name) FROM word_lists)) AS list_name FROM form_requests)
SELECT form_id, list_name, found IS NOT NULL AS blocked FROM trials LEFT JOIN hit USING (form_id, list_name)
"""

FIRST_BLOCKED_FIELD = f"""
WITH {_CHAT_HITS_CTE}
SELECT chat_id, arg_min(field, place) AS field, count(*)::INT AS hit_fields FROM chat_hits GROUP BY chat_id
"""

FIRST_HIT = f"""
WITH {LISTED_WORDS_CTE}, {_FORM_VALUES_CTE}
SELECT form_id, arg_name, spelling AS word, strpos(lowered, l.word)::INT AS position
FROM form_values JOIN listed l ON list_name = 'main' AND contains(lowered, l.word)
QUALIFY row_number() OVER (PARTITION BY form_id, arg_name ORDER BY strpos(lowered, l.word), place) = 1
"""

HIT_CONTEXTS = f"""
WITH RECURSIVE {_TEXTS_CTE},
starts(doc_id, lowered, word, start) AS (
    SELECT doc_id, lowered, unnest({list(INSULTS)}), 0::BIGINT FROM texts
    UNION ALL
    SELECT doc_id, lowered, word, start + strpos(lowered[start + 1:], word) FROM starts
    WHERE contains(lowered[start + 1:], word)
)
SELECT doc_id, word, start::INT AS position, lowered[greatest(start - 20, 1):start + length(word) + 19] AS snippet
FROM starts WHERE start > 0
"""

HIT_PATHS = f"""
WITH RECURSIVE {LISTED_WORDS_CTE}, {STRINGS_CTE}, {JSON_POINTERS_CTE}
SELECT request_id, pointer, word, depth
FROM strings JOIN main ON contains(lowered, word) JOIN places USING (request_id, id)
"""

EMBEDDED_WORD_HITS = rf"""
WITH {LISTED_WORDS_CTE}, {STRINGS_CTE},
tokens AS (SELECT request_id, unnest(regexp_extract_all(lowered, '\p{{L}}+')) AS token FROM strings),
usage AS MATERIALIZED (
    SELECT token, count(DISTINCT request_id) AS requests, count(DISTINCT tenant_id) AS tenants
    FROM tokens JOIN requests USING (request_id) GROUP BY token
)
SELECT word, usage.* FROM usage JOIN main ON contains(token, word) AND token <> word
"""

BLIND_SPOT_AUDIT = rf"""
WITH {HITS_CTE},
hiding_places(request_id, kind, text) AS MATERIALIZED (
    SELECT n.request_id, 'key', {lower("n.key")}
    FROM nodes n JOIN nodes up ON n.request_id = up.request_id AND n.parent = up.id WHERE up.type = 'OBJECT'
    UNION ALL
    SELECT request_id, 'split', lowered || lead(lowered) OVER (PARTITION BY request_id ORDER BY id) FROM strings
    UNION ALL
    SELECT request_id, 'spaced', regexp_replace(lowered, '[^\p{{L}}\p{{Nd}}]', '', 'g') FROM strings
)
SELECT DISTINCT request_id, kind FROM hiding_places JOIN main ON contains(text, word) ANTI JOIN hits USING (request_id)
"""

RESPELT_WORDS = rf"""
WITH {HITS_CTE},
uses AS (
    SELECT request_id, unnest(regexp_extract_all(lowered, '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS token
    FROM strings ANTI JOIN hits USING (request_id)
),
tokens AS (
    SELECT token, translate(token, '013457', 'oieast') AS sent,
           count(DISTINCT request_id) AS requests, count(DISTINCT user_id) AS users
    FROM uses JOIN requests USING (request_id) GROUP BY ALL
),
words AS (SELECT word, translate(word, '013457', 'oieast') AS meant FROM main WHERE length(word) >= 5)
SELECT word, token, (sent <> meant)::INT AS distance, requests, users
FROM words JOIN tokens ON abs(length(sent) - length(meant)) <= 1 AND (sent[1] = meant[1] OR sent[-1] = meant[-1])
WHERE list_bool_or([
    left(sent, place) = left(meant, place)
    AND right(sent, greatest(length(sent), length(meant)) - place - 1)
      = right(meant, greatest(length(sent), length(meant)) - place - 1)
    FOR place IN range(greatest(length(sent), length(meant)))
])
"""
