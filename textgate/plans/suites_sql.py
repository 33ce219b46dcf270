"""DuckDB reference SQL for the test suite and benchmark timing queries."""

from textgate.plans.inputs_sql import json_nodes_cte, lower

_SUITES_CTE = f"""{json_nodes_cte("suite_files", "suite_id", "file_text")},
sections AS (
    SELECT n.* FROM nodes n JOIN nodes top ON n.suite_id = top.suite_id AND n.parent = top.id
    WHERE top.parent IS NULL AND n.type = 'ARRAY' AND n.key IN ('deny_word_lists', 'sample_texts')
),
items AS MATERIALIZED (
    SELECT s.suite_id, s.key AS section, item.key::INT AS place,
           max(f.text) FILTER (f.key = 'name') AS name,
           max(f.text) FILTER (f.key = 'text') AS text,
           max(f.id) FILTER (f.key = 'words' AND f.type = 'ARRAY') AS words_id,
           count(*) FILTER (f.key = 'should_block' AND f.type = 'BOOLEAN' AND f.atom = 'true') > 0 AS should_block
    FROM sections s JOIN nodes item ON item.suite_id = s.suite_id AND item.parent = s.id
    LEFT JOIN nodes f ON f.suite_id = s.suite_id AND f.parent = item.id
    GROUP BY ALL
),
entries AS MATERIALIZED (
    SELECT i.suite_id, place AS list_pos, w.key::INT AS word_pos, w.text AS word, {lower("w.text")} AS pattern
    FROM items i JOIN nodes w ON w.suite_id = i.suite_id AND w.parent = words_id WHERE section = 'deny_word_lists'
),
checked AS MATERIALIZED (
    SELECT suite_id, file_path, CASE
        WHEN suite_id NOT IN (FROM readable) THEN 'unreadable'
        WHEN suite_id NOT IN (SELECT suite_id FROM sections GROUP BY ALL HAVING count(*) = 2) THEN 'missing_section'
        WHEN suite_id IN (
            SELECT suite_id FROM items WHERE section = 'deny_word_lists' AND (name IS NULL OR words_id IS NULL)
            UNION SELECT suite_id FROM entries WHERE coalesce(word, '') = ''
        ) THEN 'bad_list'
        WHEN suite_id IN (
            SELECT suite_id FROM items WHERE section = 'sample_texts' AND (name IS NULL OR text IS NULL)
        ) THEN 'bad_sample'
        ELSE 'ok' END AS status
    FROM suite_files
),
valid AS (SELECT suite_id FROM checked WHERE status = 'ok'),
suite_lists AS MATERIALIZED (
    SELECT suite_id, place AS list_pos, name AS list_name,
           (SELECT count(*) FROM entries e WHERE e.suite_id = i.suite_id AND e.list_pos = i.place) AS list_words
    FROM items i SEMI JOIN valid USING (suite_id) WHERE section = 'deny_word_lists'
),
suite_samples AS MATERIALIZED (
    SELECT suite_id, place AS sample_pos, name AS sample_name, text, {lower("text")} AS lowered, should_block
    FROM items SEMI JOIN valid USING (suite_id) WHERE section = 'sample_texts'
),
word_counts AS (
    SELECT suite_id, count(list_pos) AS lists, coalesce(sum(list_words), 0)::BIGINT AS word_count
    FROM valid LEFT JOIN suite_lists USING (suite_id) GROUP BY suite_id
)"""

_TRIALS_CTE = """
trials AS (
    SELECT suite_id, list_pos, sample_pos, list_name, sample_name, length(text) AS text_length, should_block,
           count(*) FILTER (contains(text, word)) > 0 AS exact_case,
           count(*) FILTER (contains(lowered, pattern)) > 0 AS ignore_case
    FROM suite_lists JOIN suite_samples USING (suite_id) LEFT JOIN entries USING (suite_id, list_pos)
    GROUP BY ALL
)"""

_TIMING_STATS_CTE = """
sorted AS (
    SELECT cpu, suite_id, impl, list_pos, sample_pos, count(*) AS n, list(elapsed_us ORDER BY elapsed_us) AS x,
           median(elapsed_us) AS middle, avg(elapsed_us) AS mean, sum(elapsed_us) AS total
    FROM hook_timings WHERE isfinite(elapsed_us) GROUP BY ALL
),
combinations AS MATERIALIZED (
    SELECT *, greatest(least(99 * (n + 1) // 100, n - 1), 1) AS j, 99 * (n + 1) - 100 * j AS d,
           if(n = 1, x[1], (x[j] * (100 - d) + x[j + 1] * d) / 100) AS p99
    FROM sorted
)"""


def _speedup(time_col: str, is_baseline: str, partition_by: str) -> str:
    baseline = (
        f"max(if({is_baseline}, {time_col}, NULL)) OVER (PARTITION BY {partition_by})"
    )
    return f"CASE WHEN {baseline} IS NULL THEN NULL WHEN {time_col} > 0 THEN {baseline} / {time_col} ELSE 0 END"


CHECK_SUITE_FILES = f"WITH {_SUITES_CTE} FROM checked"

LOAD_WORD_LISTS = f"""
WITH {_SUITES_CTE}
SELECT suite_id, list_pos, list_name, word_pos, word, pattern
FROM suite_lists LEFT JOIN entries USING (suite_id, list_pos)
QUALIFY row_number() OVER (PARTITION BY suite_id, list_pos, pattern ORDER BY word_pos) = 1
"""

LOAD_SAMPLES = f"""
WITH {_SUITES_CTE}
SELECT suite_id, sample_pos, sample_name, should_block, 'benchmark_test' AS prompt_id,
       text AS arg_text, text AS arg_system, text AS arg_other
FROM suite_samples
"""

SUITE_VERDICTS = f"""
WITH {_SUITES_CTE}, {_TRIALS_CTE}
SELECT suite_id, list_pos, sample_pos, list_name, sample_name, text_length, should_block AS expected_block,
       ignore_case AS actual_blocked, should_block = ignore_case AS matches_expected
FROM trials
"""

VALIDATE_SUITES = f"""
WITH {_SUITES_CTE}, {_TRIALS_CTE},
runs AS (SELECT suite_id, status = 'ok' AS ok, unnest(['exact_case', 'ignore_case']) AS behaviour FROM checked),
outcomes AS (
    SELECT *, if(behaviour = 'exact_case', exact_case, ignore_case) AS blocked
    FROM runs LEFT JOIN trials USING (suite_id)
)
SELECT suite_id, behaviour, if(ok, count(blocked), NULL) AS combinations,
       if(ok, count(*) FILTER (blocked AND NOT should_block), NULL) AS false_blocks,
       if(ok, count(*) FILTER (should_block AND NOT blocked), NULL) AS misses,
       ok AND count(*) FILTER (blocked <> should_block) = 0 AS passed
FROM outcomes GROUP BY suite_id, behaviour, ok
"""

WORKLOAD_PROFILE = f"""
WITH {_SUITES_CTE}
SELECT suite_id, lists, count(text) AS samples, word_count, min(length(text)) AS min_length,
       max(length(text)) AS max_length, (sum(length(text)) // nullif(count(text), 0))::BIGINT AS mean_length
FROM word_counts LEFT JOIN suite_samples USING (suite_id) GROUP BY suite_id, lists, word_count
"""

LATENCY_SUMMARY = f"""
WITH {_TIMING_STATS_CTE}
SELECT cpu, suite_id, impl, list_pos, sample_pos, n AS calls, round_even(middle, 2) AS median_us,
       round_even(p99, 2) AS p99_us, round_even(mean, 2) AS mean_us, round_even(x[1], 2) AS min_us,
       round_even(total, 2) AS total_us
FROM combinations
"""

BENCHMARK_REPORT = f"""
WITH {_SUITES_CTE}, {_TIMING_STATS_CTE},
runs AS (
    SELECT cpu, suite_id, impl, median(round_even(middle, 2)) AS median_us, median(round_even(p99, 2)) AS p99_us,
           sum(total) AS total_us
    FROM combinations GROUP BY ALL
)
SELECT cpu, suite_id, impl, word_count, median_us, p99_us, total_us,
       {_speedup("median_us", "impl = 'python_naive'", "cpu, suite_id")} AS median_speedup,
       {_speedup("p99_us", "impl = 'python_naive'", "cpu, suite_id")} AS p99_speedup,
       {_speedup("total_us", "impl = 'python_naive'", "cpu, suite_id")} AS total_speedup
FROM runs LEFT JOIN word_counts USING (suite_id)
"""

MATCHER_FAMILY_COMPARISON = f"""
WITH {_TIMING_STATS_CTE},
families AS (
    SELECT cpu, family, count(*) AS tests, avg(mean) AS mean_us, min(mean) AS min_us, max(mean) AS max_us
    FROM combinations JOIN (VALUES ('python'), ('rust')) f(family) ON contains(lower(impl), family) GROUP BY ALL
)
SELECT *, {_speedup("mean_us", "family = 'python'", "cpu")} AS speedup FROM families
"""

FASTEST_MATCHER_BY_LIST_SIZE = f"""
WITH {_SUITES_CTE}, {_TIMING_STATS_CTE},
entrants AS (
    SELECT list_words, impl, row_number() OVER (contest ORDER BY middle, impl) AS place
    FROM combinations JOIN suite_lists USING (suite_id, list_pos)
    WINDOW contest AS (PARTITION BY cpu, suite_id, list_pos, sample_pos)
    QUALIFY count(*) OVER contest >= 2
)
SELECT list_words, impl, count(*) AS contests, count(*) FILTER (place = 1) AS wins FROM entrants GROUP BY ALL
"""

# Regress log latency and log text length on log word count, then regress the latency residuals
# on the length residuals (Frisch and Waugh, 1933).
FIT_LATENCY_MODEL = f"""
WITH {_SUITES_CTE}, {_TIMING_STATS_CTE},
points AS MATERIALIZED (
    SELECT cpu, impl, mean, list_words, length(text) AS chars
    FROM combinations JOIN suite_lists USING (suite_id, list_pos) JOIN suite_samples USING (suite_id, sample_pos)
    WHERE mean > 0 AND list_words > 0 AND text <> ''
),
residuals AS (
    SELECT cpu, impl, ln(mean) AS t, ln(list_words) AS w, ln(chars) AS c,
           t - w * regr_slope(t, w) OVER fit AS t_rest, c - w * regr_slope(c, w) OVER fit AS c_rest
    FROM points WINDOW fit AS (PARTITION BY cpu, impl)
),
fits AS (
    SELECT cpu, impl, count(*) AS points, avg(t) AS t_mean, avg(w) AS w_mean, avg(c) AS c_mean,
           regr_slope(t, w) AS t_on_w, regr_slope(c, w) AS c_on_w,
           CASE WHEN min(w) < max(w) AND min(c) < max(c) AND max(c_rest) - min(c_rest) > 1e-9
                THEN regr_slope(t_rest, c_rest) FILTER (isfinite(c_rest)) END AS g
    FROM residuals GROUP BY cpu, impl
)
SELECT cpu, impl, points, t_mean - (t_on_w - g * c_on_w) * w_mean - g * c_mean AS intercept,
       t_on_w - g * c_on_w AS words_exponent, g AS length_exponent
FROM fits
"""
