"""DuckDB fragments shared by the ``*_sql`` modules. Matching is brute force (every word on every string) for clarity."""

from collections.abc import Sequence

from textgate.plans.inputs import INSULTS


def lower(expr: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's built-in lacks the two-character form of İ and the final form of Σ."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’"
    final_sigma = (
        rf"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|$))"
    )
    return rf"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), '{final_sigma}', '\1ς\2', 'g'))"


def contains_any_sql(expr: str, words: Sequence[str] = INSULTS) -> str:
    """Build a SQL predicate that checks whether ``expr`` contains any of ``words``. It never evaluates to null."""
    return (
        "coalesce("
        + " OR ".join(f"contains({expr}, '{word}')" for word in words)
        + ", false)"
    )


def json_nodes_cte(table: str, key_col: str, json_col: str) -> str:
    """Build the CTEs ``readable`` (IDs of rows with strict JSON and no duplicate keys) and ``nodes`` (their JSON nodes)."""
    json_without_strings = (
        rf"""regexp_replace({json_col}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    )
    return rf"""
well_formed AS MATERIALIZED (
    SELECT {key_col}, {json_col} AS document FROM {table}
    WHERE json_valid({json_col}) AND NOT regexp_matches({json_without_strings}, '(?i),\s*[\]}}]|nan|inf')
),
tree AS MATERIALIZED (
    SELECT {key_col}, t.id, t.parent, t.key, t.type, t.atom ->> '$' AS atom,
           CASE WHEN t.type = 'VARCHAR' THEN t.atom ->> '$' END AS text
    FROM well_formed, json_tree(document) t
),
readable AS MATERIALIZED (
    SELECT {key_col} FROM well_formed EXCEPT SELECT {key_col} FROM tree GROUP BY {key_col}, parent, key HAVING count(*) > 1
),
nodes AS MATERIALIZED (SELECT * FROM tree SEMI JOIN readable USING ({key_col}))"""


LISTED_WORDS_CTE = f"""
listed AS MATERIALIZED (
    SELECT list_name, place, spelling, {lower("spelling")} AS word
    FROM (SELECT list_name, unnest(words) AS spelling, generate_subscripts(words, 1) AS place FROM word_lists)
    WHERE spelling <> ''
),
main AS MATERIALIZED (SELECT DISTINCT word FROM listed WHERE list_name = 'main')"""

STRINGS_CTE = f"""
once AS MATERIALIZED (SELECT DISTINCT * FROM prompt_requests),
{json_nodes_cte("once", "request_id", "args")},
requests AS MATERIALIZED (
    SELECT *, args IS NOT NULL AND request_id NOT IN (FROM readable) AS unreadable,
           make_timestamp(epoch_us(received_at)) AS received, make_timestamp(epoch_us(logged_at)) AS logged
    FROM once
),
strings AS MATERIALIZED (SELECT request_id, id, text, {lower("text")} AS lowered FROM nodes WHERE type = 'VARCHAR')"""

HITS_CTE = f"""{LISTED_WORDS_CTE}, {STRINGS_CTE},
hits AS MATERIALIZED (SELECT DISTINCT request_id, word FROM strings JOIN main ON contains(lowered, word))"""

LIST_HITS_CTE = f"""{LISTED_WORDS_CTE}, {STRINGS_CTE},
hits AS MATERIALIZED (
    SELECT DISTINCT request_id, list_name, word FROM strings JOIN listed ON contains(lowered, word)
)"""

VERDICTS_CTE = f"""{HITS_CTE},
judged AS MATERIALIZED (
    SELECT *, if(is_rejected, 'rejected', 'accepted') AS verdict
    FROM (SELECT *, unreadable OR request_id IN (SELECT request_id FROM hits) AS is_rejected FROM requests)
)"""

# Must come after VERDICTS_CTE.
RESCREENED_VERDICTS_CTE = """
rejudged AS (
    SELECT *, unreadable OR request_id IN (
        SELECT request_id FROM strings JOIN listed ON list_name = 'candidate' AND contains(lowered, word)
    ) AS is_rejected_later
    FROM judged
)"""

LATEST_LABELS_CTE = """
latest_labels AS (
    SELECT request_id, coalesce(should_block, false) AS label FROM review_labels
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

# Must come after LISTED_WORDS_CTE and STRINGS_CTE.
FLAT_HITS_CTE = f"""
arguments AS MATERIALIZED (
    SELECT n.request_id, n.id, n.key, n.type, n.text, {lower("n.text")} AS lowered
    FROM nodes n JOIN nodes top ON n.request_id = top.request_id AND n.parent = top.id
    WHERE top.parent IS NULL AND top.type = 'OBJECT'
),
lower_flat AS NOT MATERIALIZED (
    SELECT request_id, list_name, id, key FROM arguments JOIN listed ON contains(lowered, word)
),
exact_flat AS NOT MATERIALIZED (
    SELECT request_id, list_name, id, key FROM arguments JOIN listed ON contains(text, spelling)
    UNION ALL
    SELECT a.request_id, list_name, a.id, a.key
    FROM arguments a JOIN nodes m ON m.request_id = a.request_id AND m.parent = a.id
    JOIN listed ON spelling = if(a.type = 'ARRAY', m.text, m.key)
)"""

# Must come after STRINGS_CTE, in a WITH RECURSIVE clause.
JSON_POINTERS_CTE = """
places(request_id, id, pointer, depth, in_object) AS (
    SELECT request_id, id, '', 0, type = 'OBJECT' FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.request_id, n.id, pointer || '/' || replace(replace(n.key, '~', '~0'), '/', '~1'), depth + 1, in_object
    FROM places p JOIN nodes n ON n.request_id = p.request_id AND n.parent = p.id
)"""


def policy_hits(
    table_prefix: str = "gate", word_hits: str = "deep_hits", chosen: str = "true"
) -> str:
    """Build the ``policy_hits`` and ``blocks`` CTEs for one configuration, filtering policies by ``chosen``.

    Must come after STRINGS_CTE.
    """
    return f"""
bindings AS (SELECT route_path, unnest(plugins) AS policy_name FROM {table_prefix}_routes),
scopes AS (SELECT policy_id, unnest(conditions) AS c FROM {table_prefix}_policies),
applying AS MATERIALIZED (
    SELECT DISTINCT request_id, policy_id, policy_name, policy_mode, priority
    FROM {table_prefix}_policies p LEFT JOIN scopes USING (policy_id)
    JOIN requests r
      ON (coalesce(len(c.prompts), 0) = 0 OR list_contains(c.prompts, prompt_id))
     AND (coalesce(len(c.server_ids), 0) = 0 OR list_contains(c.server_ids, server_id))
     AND (coalesce(len(c.tenant_ids), 0) = 0 OR list_contains(c.tenant_ids, tenant_id))
    WHERE policy_mode IN ('enforce', 'permissive') AND {chosen}
      AND (NOT EXISTS (FROM bindings b WHERE b.policy_name = p.policy_name)
           OR EXISTS (FROM bindings b WHERE b.policy_name = p.policy_name AND b.route_path = r.route_path))
),
policy_words AS MATERIALIZED (
    SELECT *, {lower("spelling")} AS word
    FROM (SELECT policy_id, policy_name, unnest(config.words) AS spelling FROM {table_prefix}_policies) WHERE spelling <> ''
),
deep_hits AS (SELECT request_id, policy_id, policy_name FROM strings JOIN policy_words ON contains(lowered, word)),
policy_hits AS MATERIALIZED (
    SELECT a.* FROM applying a JOIN requests USING (request_id) WHERE unreadable
    UNION
    SELECT * FROM applying SEMI JOIN {word_hits} USING (request_id, policy_id)
),
blocks AS (
    FROM policy_hits WHERE policy_mode = 'enforce'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY priority NULLS LAST, policy_id) = 1
)"""


POLICY_HITS_CTE = f"{STRINGS_CTE}, {policy_hits()}"

EDITS_CTE = f"""
edits AS (
    SELECT DISTINCT list_name, {lower("word")} AS word, make_timestamp(epoch_us(edited_at)) AS edited, edit_id,
           edit_kind = 'add' AS in_force
    FROM list_edits WHERE edit_kind IN ('add', 'remove') AND word <> ''
    UNION
    SELECT list_name, word, NULL, NULL, true FROM listed
)"""
