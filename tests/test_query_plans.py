"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import get_final_plan
from textgate import Matcher, gate, keep_blocked
from textgate.analysis import list_history, users
from textgate.plans.catalog import discover_queries
from textgate.sources.suites import parse_suites, extract_suite_patterns
from textgate.sources.tables import read_table
from textgate.storage.scratch import materialize

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_final_plan(QUERIES[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "name",
    "screen_text screen_columns screen_fields screen_nested list_matrix first_hit screen_join_clean".split(),
)
def test_screens_use_one_arrow_udf_pass_and_no_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "daily_block_rates",
        "retries_after_block",
        "word_cooccurrence",
        "list_overlap",
        "policy_effects",
        "screen_as_of",
    ],
)
def test_reports_parse_and_match_in_one_udf_pass_before_any_shuffle(
    plan_of, monkeypatch, name
):
    intermediate_plans = []
    for module in (list_history, users):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: intermediate_plans.append(get_final_plan(df)) or materialize(df),
        )
    plan = "\n".join([plan_of(name), *intermediate_plans])
    assert plan.count("EvalPython") == 1
    assert "Exchange" not in re.search(r"EvalPython.*?FileScan", plan, re.DOTALL)[0]
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["evaluate_labels", "word_scorecard", "hit_paths", "blind_spot_audit"]
)
def test_reports_do_not_shuffle_payloads(plan_of, name):
    assert (
        "Exchange"
        not in re.search(r"EvalPython.*?FileScan", plan_of(name), re.DOTALL)[0]
    )


def test_native_screens_use_no_python_udf(spark, supplied_data, plan_of):
    documents = read_table(spark, supplied_data, "documents")
    assert "Python" not in get_final_plan(
        keep_blocked(documents, "text", Matcher(["scum", "trash"], strategy="native"))
    )
    assert "Python" not in plan_of("screen_custom_predicate")


def test_filtering_on_verdict_evaluates_udf_once(spark, supplied_data):
    requests_df = read_table(spark, supplied_data, "prompt_requests").filter(
        "tenant_id = 't001'"
    )
    plan = get_final_plan(
        gate(requests_df, ["spam", "scam"])
        .filter("verdict = 'rejected'")
        .select("request_id")
    )
    assert plan.count("EvalPython") == 1
    assert "EqualTo(tenant_id,t001)" in plan
    assert "ReadSchema: struct<request_id:bigint,tenant_id:string,args:string>" in plan


def test_flat_screen_prunes_schema_to_top_level_strings(spark, supplied_data):
    chats = read_table(spark, supplied_data, "chat_requests")
    plan = get_final_plan(
        keep_blocked(chats, "args", ["spam", "scam"], deep=False).select("chat_id")
    )
    assert (
        "ReadSchema: struct<chat_id:bigint,args:struct<user_text:string,system_text:string>>"
        in plan
    )


def test_suites_load_and_run_without_shuffle(spark, supplied_data, plan_of):
    suites = parse_suites(read_table(spark, supplied_data, "suite_files"))
    assert "Exchange" not in get_final_plan(extract_suite_patterns(suites))
    assert "Exchange" not in plan_of("suite_verdicts")


def test_review_sample_limits_strata_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("review_sample"))


@pytest.mark.parametrize("name", ["unprotected_traffic", "check_policies"])
def test_scope_reports_prune_payload_column(plan_of, name):
    assert "args" not in plan_of(name)
