"""Validate and evaluate a gateway configuration against real traffic.

Scopes depend on only a few columns, so the log is pre-aggregated by those columns before scopes are evaluated.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.arrays import typed_literal
from textgate.operators.policies import ENFORCE, MODES, PolicySet, enforcing
from textgate.operators.request_log import select_distinct_requests
from textgate.sources.gateway_config import CONDITION_COLUMNS, GatewayConfig
from textgate.sources.tables import create_local_df


def find_policy_problems(config: GatewayConfig, requests: DataFrame) -> DataFrame:
    """Return one ``(policy_id, problem)`` row per failed validation check, regardless of policy mode.

    ``unseen_scope`` and ``unseen_route`` mean that the policy references a prompt, server, tenant or route that does
    not appear in any request.
    """
    words = F.col("config.words")
    checks = {
        "unknown_mode": F.col("policy_mode").isNull()
        | ~F.col("policy_mode").isin(*MODES),
        "no_priority": F.col("priority").isNull(),
        "repeated_name": F.count("*").over(Window.partitionBy("policy_name")) > 1,
        "bad_words": words.isNull()
        | F.exists(words, lambda word: word.isNull() | (word == "")),
        "no_words": F.size(words) == 0,
    }
    check_results = config.policies.select(
        "policy_id", *(check.alias(name) for name, check in checks.items())
    )
    config_problems = (
        check_results.unpivot("policy_id", list(checks), "problem", "found")
        .filter("found")
        .drop("found")
    )

    scope_columns = [*CONDITION_COLUMNS.values(), "route_path"]
    seen_values = (
        requests.select(*scope_columns)
        .unpivot([], scope_columns, "column", "value")
        .distinct()
    )
    unseen_values = _get_scope_values(config).join(
        seen_values, ["column", "value"], "left_anti"
    )
    problem = F.when(F.col("column") == "route_path", "unseen_route").otherwise(
        "unseen_scope"
    )
    return config_problems.unionByName(
        unseen_values.select("policy_id", problem.alias("problem")).distinct()
    )


def _get_scope_values(config: GatewayConfig) -> DataFrame:
    """Return ``(policy_id, column, value)`` for each request column value that a policy is scoped to."""
    fields = [
        F.col("condition")[field].alias(column)
        for field, column in CONDITION_COLUMNS.items()
    ]
    scopes = (
        config.policies.select("policy_id", F.explode("conditions").alias("condition"))
        .unpivot("policy_id", fields, "column", "values")
        .select(
            "policy_id", "column", F.explode(F.array_compact("values")).alias("value")
        )
    )
    route_plugins = config.routes.select(
        F.col("route_path").alias("value"), F.explode("plugins").alias("policy_name")
    )
    route_scopes = route_plugins.join(config.policies, "policy_name").withColumn(
        "column", F.lit("route_path")
    )
    return scopes.unionByName(route_scopes.select(*scopes.columns))


def policy_effects(requests: DataFrame, policies: PolicySet) -> DataFrame:
    """Count the requests that each policy ``applied`` to, ``hit`` and ``blocked``.

    ``hit_alone`` counts the hits that no other enforcing policy matches: the blocks lost by removing an enforcing
    policy, or gained by enforcing a permissive one.
    """
    evaluated = select_distinct_requests(
        policies.with_triggered(requests, "triggered"),
        *policies.scope_columns,
        "triggered"
    )
    scope_counts = evaluated.groupBy(*policies.scope_columns, "triggered").count()
    hits = policies.applying(F.col("triggered"))
    outcomes = scope_counts.withColumns(
        {"hits": hits["policy_id"], "blockers": enforcing(hits)["policy_id"]}
    )

    policy_id = F.col("policy_id")
    is_hit = F.array_contains("hits", policy_id)
    effects = (
        outcomes.withColumn("policy_id", F.explode(policies.applying()["policy_id"]))
        .groupBy("policy_id")
        .agg(
            F.sum("count").alias("applied"),
            _count_requests_where(is_hit).alias("hit"),
            _count_requests_where(F.get("blockers", 0) == policy_id).alias("blocked"),
            _count_requests_where(
                is_hit
                & F.forall("blockers", lambda blocker_id: blocker_id == policy_id)
            ).alias("hit_alone"),
        )
    )
    policy_id_rows = [(policy.policy_id,) for policy in policies.policies]
    all_policies = create_local_df(
        requests.sparkSession, policy_id_rows, "policy_id bigint"
    )
    return all_policies.join(effects, "policy_id", "left").fillna(0)


def compare_configurations(
    requests: DataFrame, old: PolicySet, new: PolicySet
) -> DataFrame:
    """Return the requests whose blocking policy name differs between two configurations, parsing each payload once.

    ``change`` is ``quarantined`` if only the new one blocks, ``released`` if only the old does, else ``reassigned``.
    """
    old_enforcing, new_enforcing = (
        sorted(
            (policy for policy in policy_set.policies if policy.mode == ENFORCE),
            key=lambda policy: policy.policy_id,
        )
        for policy_set in (old, new)
    )
    combined = PolicySet(
        replace(policy, policy_id=index)
        for index, policy in enumerate(old_enforcing + new_enforcing)
    )
    policy_names = typed_literal(
        [policy.name for policy in combined.policies], "array<string>"
    )
    hits = combined.applying(F.col("triggered"))["policy_id"].cast("array<int>")
    blocker_columns = {
        "old_policy": F.get(
            policy_names,
            F.get(F.filter("hits", lambda index: index < len(old_enforcing)), 0),
        ),
        "new_policy": F.get(
            policy_names,
            F.get(F.filter("hits", lambda index: index >= len(old_enforcing)), 0),
        ),
    }
    evaluated = (
        combined.with_triggered(requests, "triggered")
        .withColumn("hits", hits)
        .withColumns(blocker_columns)
    )
    change_type = F.when(F.isnull("old_policy"), "quarantined").when(
        F.isnull("new_policy"), "released"
    )
    changed = evaluated.filter("NOT old_policy <=> new_policy").withColumn(
        "change", change_type.otherwise("reassigned")
    )
    return select_distinct_requests(
        changed, "tenant_id", "route_path", *blocker_columns, "change"
    )


def unprotected_traffic(requests: DataFrame, policies: PolicySet) -> DataFrame:
    """Return the routes and tenants with requests not covered by any enforcing policy with a non-empty word list.

    Payloads are not read.
    """
    policies.bind(requests)
    group_columns = sorted({"route_path", "tenant_id", *policies.scope_columns})
    scope_counts = (
        select_distinct_requests(requests, *group_columns)
        .groupBy(*group_columns)
        .count()
    )
    is_protected = F.exists(
        enforcing(policies.applying()), lambda policy: policy["has_words"]
    )
    return (
        scope_counts.groupBy("route_path", "tenant_id")
        .agg(
            F.sum("count").alias("requests"),
            _count_requests_where(~is_protected).alias("unprotected"),
        )
        .filter("unprotected > 0")
    )


def _count_requests_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
