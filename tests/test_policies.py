import json
import logging

import pytest
from pyspark.sql import functions as F

from tests.support import request, rows, table
from textgate import ConfigurationError, Policy, PolicySet, apply_policies
from textgate.jobs.gates import run_policy_gate
from textgate.sources.gateway_config import load_policies, read_config
from textgate.sources.tables import create_local_df, read_parquet

GATEWAY_CONFIG = """
plugins:
  - name: some_other_filter
    config: {threshold: 3}
  - name: chat_rules
    hooks: [prompt_pre_fetch]
    priority: 100
    conditions:
      - prompts: [p1]
        server_ids: []
    config:
      words: [spam, ""]
  - name: misspelt
    mode: Enforced
    config:
      words: [fine]
routes:
  - path: /chat
    plugins: [chat_rules]
"""


def collect_verdicts(spark, policies, requests, *columns):
    verdicts_df = apply_policies(
        table(spark, "prompt_requests", requests), PolicySet(policies)
    )
    return [row[1:] for row in rows(verdicts_df, "request_id", *columns)]


def test_blocking_policy_is_chosen_by_ascending_priority_nulls_last_then_id(spark):
    policies = [
        Policy(1, "unranked", ["a", "b", "c"]),
        Policy(3, "late twin", ["a", "b"], priority=5),
        Policy(2, "early twin", ["a", "b"], priority=5),
        Policy(4, "urgent", ["a"], priority=-1),
    ]
    requests = [request(i, text) for i, text in enumerate("abcd")]
    assert collect_verdicts(spark, policies, requests, "blocked_by") == [
        (4,),
        (2,),
        (1,),
        (None,),
    ]


def test_permissive_policies_flag_and_disabled_policies_are_ignored(spark):
    policies = [
        Policy(1, "rules", ["spam"], priority=1),
        Policy(2, "watch", ["spam", "scam"], mode="permissive", priority=9),
        Policy(3, "trial", ["spam"], mode="permissive", priority=2),
        Policy(4, "retired", ["scam"], mode="disabled"),
    ]
    message = "Pre prompting fetch blocked by plugin rules: deny - Prompt not allowed (A deny word was found in the prompt)"
    assert collect_verdicts(
        spark,
        policies,
        [request(1, "spam"), request(2, "scam")],
        "verdict",
        "flagged_by",
        "message",
    ) == [
        ("rejected", [2, 3], message),
        ("accepted", [2], None),
    ]


def test_policy_applies_when_all_fields_of_any_condition_match(spark):
    conditions = [
        {"tenant_id": ["t1"], "prompt_id": ["p1"]},
        {"server_id": ["s"], "tenant_id": []},
    ]
    policy = Policy(1, "scoped", ["fine"], conditions=conditions)
    requests = [
        request(1),
        request(2, prompt_id="p2"),
        request(3, tenant_id=None),
        request(4, tenant_id=None, server_id="s"),
    ]
    assert collect_verdicts(spark, [policy], requests, "blocked_by") == [
        (1,),
        (None,),
        (None,),
        (1,),
    ]


def test_unreadable_payloads_match_every_applicable_policy(spark):
    policies = [Policy(1, "wordless", [], conditions=[{"tenant_id": ["t1"]}])]
    requests = [
        request(1, args="{"),
        request(2, args="{", tenant_id="t2"),
        request(3, args=None),
    ]
    assert collect_verdicts(spark, policies, requests, "blocked_by") == [
        (1,),
        (None,),
        (None,),
    ]
    assert (
        collect_verdicts(spark, [], requests, "verdict", "flagged_by")
        == [("accepted", [])] * 3
    )


def test_typed_payloads_can_be_scoped_by_any_column(spark):
    df = create_local_df(
        spark, [(7, ["spam"]), (8, ["spam"])], "region int, body array<string>"
    )
    policies = PolicySet(
        [Policy(1, "regional", ["spam"], conditions=[{"region": ["7"]}])]
    )
    assert rows(
        apply_policies(df, policies, payload="body"), "region", "blocked_by"
    ) == [(7, 1), (8, None)]


def test_invalid_policies_raise(spark):
    with pytest.raises(ValueError, match="unknown mode"):
        Policy(1, "a", [], mode="Enforce")
    with pytest.raises(ValueError, match="one string"):
        Policy(1, "a", [], conditions=[{"tenant_id": "t1"}])
    with pytest.raises(ValueError, match="same policy_id"):
        PolicySet([Policy(1, "a", []), Policy(1, "b", [])])


def test_permissive_hits_are_written_to_audit_output(spark, tmp_path):
    policies = PolicySet(
        [Policy(1, "rules", ["spam"]), Policy(2, "watch", ["s"], mode="permissive")]
    )
    requests_df = table(
        spark, "prompt_requests", [request(1), request(2, "spam"), request(2, "spam")]
    )
    assert rows(
        run_policy_gate(requests_df, policies, str(tmp_path)),
        "request_id",
        "output",
        "flagged_policy",
        "args",
    ) == [
        (1, "accepted", None, '{"text": "fine"}'),
        (2, "audit", 2, None),
        (2, "rejected", None, '{"text": "spam"}'),
    ]


def test_loads_config_file_and_warns_about_invalid_entries(spark, tmp_path, caplog):
    pytest.importorskip("yaml")
    (tmp_path / "gateway.yaml").write_text(GATEWAY_CONFIG)
    with caplog.at_level(logging.WARNING, logger="textgate"):
        policies = load_policies(read_config(spark, str(tmp_path / "gateway.yaml")))
    assert "mode 'Enforced' is unknown" in caplog.text
    assert "1 empty words" in caplog.text
    assert "'some_other_filter': passed over" in caplog.text
    requests = [
        request(1, "spam", route_path="/chat"),
        request(2, "spam", route_path="/other"),
        request(3, route_path="/chat"),
    ]
    assert collect_verdicts(spark, policies.policies, requests, "blocked_by") == [
        (1,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("words", ["[404]", '"spam"'])
def test_config_words_are_not_coerced_to_list_of_strings(spark, tmp_path, words):
    (tmp_path / "gateway.json").write_text(
        f'{{"plugins": [{{"name": "a", "config": {{"words": {words}}}}}]}}'
    )
    with pytest.raises(ValueError, match="list of strings"):
        read_config(spark, str(tmp_path / "gateway.json"))


def load_plugin_policies(spark, tmp_path, *plugins):
    entries = [
        {"name": "rules", "config": {"words": ["Spam"]}} | plugin for plugin in plugins
    ]
    (tmp_path / "gateway.json").write_text(json.dumps({"plugins": entries}))
    kinds = {"filters.Exact": "exact_flat", "filters.Deep": "lower_deep"}
    return load_policies(
        read_config(spark, str(tmp_path / "gateway.json"), kinds=kinds)
    )


@pytest.mark.parametrize(
    ("plugins", "complaint"),
    [
        ([{"config": {"word": ["spam"]}}], "no plugin"),
        (
            [{}, {"kind": "filters.Exact", "config": {"word": ["spam"]}}],
            "'words' is missing",
        ),
        ([{"conditions": [{"tenants": ["t1"]}]}], "can restrict only"),
        ([{"behaviour": "fuzzy"}], "unknown behaviour"),
        ([{"plugin": "filters.fuzzy.Filter"}], "unknown behaviour"),
    ],
)
def test_config_typo_raises_instead_of_dropping_or_widening_policy(
    spark, tmp_path, plugins, complaint
):
    with pytest.raises(ValueError, match=complaint):
        load_plugin_policies(spark, tmp_path, *plugins)


def test_policy_uses_behaviour_and_hooks_from_plugin_config(spark, tmp_path, caplog):
    plugins = [
        {"hooks": ["elsewhere"]},
        {"kind": "filters.Exact"},
        {"behaviour": "lower_flat"},
    ]
    with caplog.at_level(logging.WARNING, logger="textgate"):
        policies = load_plugin_policies(
            spark, tmp_path, *plugins, {"plugin": "filters.Deep"}
        )
    assert "hooks ['elsewhere']" in caplog.text
    payloads = [
        (1, ("Spam", [])),
        (2, ("spam", [])),
        (3, (None, ["spam"])),
        (4, ("", ["Spam"])),
        (5, None),
    ]
    typed_df = create_local_df(
        spark, payloads, "id int, args struct<text:string, items:array<string>>"
    )
    for requests_df in (typed_df, typed_df.selectExpr("id", "to_json(args) AS args")):
        blocked_by = rows(apply_policies(requests_df, policies), "id", "blocked_by")
        assert blocked_by == [(1, 2), (2, 3), (3, 4), (4, 2), (5, None)]


def test_scope_columns_are_validated_before_job_starts(spark, tmp_path):
    scoped_policies = PolicySet(
        [
            Policy(
                1,
                "rules",
                ["spam"],
                conditions=[{"tenant_id": ["t1"], "unlimited": []}],
            )
        ]
    )
    requests_df = table(spark, "prompt_requests", [request(1, "spam")])
    for batch_df in (requests_df, requests_df.withColumnRenamed("tenant_id", "tenant")):
        batch_df.write.parquet(str(tmp_path / "log"), "append")
    invalid_inputs = {
        "the requests have only": requests_df.drop("tenant_id"),
        "parquet lacks it": read_parquet(
            spark, str(tmp_path / "log"), "prompt_requests", optional=["tenant_id"]
        ),
        "type void": requests_df.withColumn("tenant_id", F.lit(None)),
        "type array<string>": requests_df.withColumn("tenant_id", F.array("tenant_id")),
    }
    for expected_error, invalid_df in invalid_inputs.items():
        with pytest.raises(
            ConfigurationError,
            match=f"policy 'rules' is scoped by the column tenant_id, .*{expected_error}",
        ):
            run_policy_gate(invalid_df, scoped_policies, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert rows(
        apply_policies(
            requests_df.withColumnRenamed("tenant_id", "TENANT_ID"), scoped_policies
        ),
        "blocked_by",
    ) == [(1,)]
    disabled_policies = PolicySet(
        [Policy(1, "rules", ["spam"], mode="disabled", conditions=[{"region": ["7"]}])]
    )
    assert rows(apply_policies(requests_df, disabled_policies), "verdict") == [
        ("accepted",)
    ]
