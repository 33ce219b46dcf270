"""Tests for the large word list code paths, forced by lowering the size limits. Results must not change."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    get_final_plan,
    request,
    rows,
    run_sql,
    get_reference_sql,
    table,
)
from textgate import ConfigurationError, screen_join
from textgate.functions import automata, dictionary
from textgate.functions.dictionary import store_dictionary
from textgate.operators import phrase_join
from textgate.plans.catalog import discover_queries
from textgate.plans.inputs import load_configured_policies, listed_words
from textgate.sources import tables, word_lists
from textgate.storage import folders
from textgate.streaming.runtime import await_all, read_arrivals, start_append_stream

# Together, these queries cover every matcher expression and every way of loading words.
QUERIES = """
    gate_requests gate_exact_flat gate_lower_flat gate_by_policies gate_request_stream gate_inbox_stream first_hit
    embedded_word_hits evaluate_labels list_matrix screen_as_of unprotected_traffic feed_hindsight screen_sql_payloads
    vet_feed_updates list_change_impact word_scorecard respelt_words prune_list_by_labels export_review_suites
    rescreen_after_list_change
""".split()


@pytest.fixture
def low_limits(monkeypatch):
    for module in (automata, phrase_join, word_lists):
        monkeypatch.setattr(module, "BROADCAST_LIMIT", 12)


@pytest.mark.parametrize("name", QUERIES)
def test_queries_match_reference_sql_with_low_broadcast_limit(
    spark, awkward_data, low_limits, name
):
    query = discover_queries()[name]
    assert_tables_equal(
        query(spark, awkward_data).toArrow(),
        run_sql(get_reference_sql(query), awkward_data),
    )


def test_large_lists_are_not_collected_and_oversized_config_raises(
    spark, awkward_data, low_limits, monkeypatch
):
    assert isinstance(listed_words(spark, awkward_data), DataFrame)
    policies = load_configured_policies(spark, awkward_data).policies
    assert all(
        isinstance(policy.words, DataFrame) or policy.words == [] for policy in policies
    )
    monkeypatch.setattr(tables, "CONFIGURATION_LIMIT", 200)
    with pytest.raises(ConfigurationError, match="200 at most"):
        load_configured_policies(spark, awkward_data)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_sharded_dictionary_returns_only_patterns_found_in_input_texts(
    spark, monkeypatch, is_mounted
):
    monkeypatch.setattr(dictionary, "SHARD_BYTES", 40_000)
    monkeypatch.setattr(dictionary, "_ROWS_AT_ONCE", 50)
    if not is_mounted:
        monkeypatch.setattr(folders, "mounted_path", lambda spark, path: None)
    rng = random.Random(6)
    patterns = {"".join(rng.choices("abé ", k=rng.randint(1, 40))) for _ in range(3000)}
    texts = ["".join(rng.choices(sorted(patterns), k=3)) for _ in range(5)]
    entries_df = tables.create_local_df(
        spark,
        [(pattern, [len(pattern)]) for pattern in patterns],
        "phrase string, labels array<int>",
    )
    stored_dict = store_dictionary(entries_df)
    expected = sorted(
        (pattern, [len(pattern)])
        for pattern in patterns
        if any(pattern in text for text in texts)
    )
    assert (
        sorted(stored_dict.entries_in(texts)) == expected
        and len(expected) < len(patterns) / 5
    )
    assert (
        list(stored_dict.entries_in([]))
        == list(stored_dict.entries_in(["nothing"]))
        == []
    )


@pytest.mark.parametrize(
    "limit", [automata.BROADCAST_LIMIT, 0], ids=["broadcast", "stored"]
)
def test_phrase_join_preserves_columns_and_supports_streaming_at_any_size(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(automata, "BROADCAST_LIMIT", limit)
    phrases_df = tables.create_local_df(
        spark, [("Red Flag",), ("",), (None,)], "phrase string"
    )
    table(
        spark, "prompt_requests", [request(1), request(2, "RED FLAGS")]
    ).write.parquet(f"{tmp_path}/log")
    user_columns = {
        name: F.lit("mine") for name in ("_digest", "_strings", "_found", "_blocked")
    }
    batch_df, stream_df = (
        screen_join(
            reader(spark, f"{tmp_path}/log", "prompt_requests").withColumns(
                user_columns
            ),
            "args",
            phrases_df,
            keep="clean",
        )
        for reader in (tables.read_parquet, read_arrivals)
    )
    await_all(start_append_stream(stream_df, f"{tmp_path}/job"))
    for clean_df in (batch_df, spark.read.parquet(f"{tmp_path}/job/output")):
        assert rows(clean_df, "request_id", *user_columns) == [(1, *["mine"] * 4)]
    plan = get_final_plan(batch_df)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
