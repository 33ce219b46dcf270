"""Load the gateway configuration from policy and route tables, or from one YAML or JSON file containing both."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from textgate.errors import ConfigurationError
from textgate.functions.arrays import typed_literal
from textgate.operators.gate import Behaviour
from textgate.operators.policies import DISABLED, ENFORCE, MODES, Policy, PolicySet
from textgate.sources.config_files import (
    is_config_file,
    read_config_file,
    required,
    validate_string_list,
)
from textgate.sources.tables import (
    SCHEMAS,
    collect_configuration,
    create_local_df,
    read_parquet,
    read_table,
)
from textgate.sources.word_lists import collect_valid_lists

log = logging.getLogger(__name__)

# Maps each condition field to the request column it filters on.
CONDITION_COLUMNS = {
    "prompts": "prompt_id",
    "server_ids": "server_id",
    "tenant_ids": "tenant_id",
}

# The gateway hook at which prompts are screened.
PROMPT_HOOK = "prompt_pre_fetch"

# Optional policy table columns. By default, a policy uses the lower-deep behaviour and applies at the prompt hook.
_SETTINGS_SCHEMA = "behaviour string, hooks array<string>"


class GatewayConfig(NamedTuple):
    """Raw, unvalidated configuration: ``gate_policies`` with its settings columns, and ``gate_routes``."""

    policies: DataFrame
    routes: DataFrame

    def with_settings(self, settings: Mapping[str, Mapping]) -> Self:
        """Return a copy with ``behaviour`` or ``hooks`` overridden for the policies named in ``settings``."""
        overrides = F.try_element_at(
            typed_literal(settings, f"map<string, struct<{_SETTINGS_SCHEMA}>>"),
            F.col("policy_name"),
        )
        updated_columns = {
            name: F.coalesce(overrides[name], name) for name in ("behaviour", "hooks")
        }
        return self._replace(policies=self.policies.withColumns(updated_columns))


def read_config(
    spark: SparkSession,
    path: str,
    *,
    tables: str = "gate",
    kinds: Mapping[str, Behaviour] | None = None,
) -> GatewayConfig:
    """Read a YAML or JSON file with ``plugins`` and ``routes``, or a folder's ``<tables>_policies`` and ``_routes``.

    Policies in a file are numbered from 1 in file order, and ``mode`` defaults to enforce. Instead of ``behaviour``, a
    plugin may set a ``kind`` or ``plugin`` that ``kinds`` maps to a behaviour. A plugin with neither ``words`` nor a
    known behaviour belongs to another filter and is skipped with a warning. A file with no policies or a condition
    with an unknown field raises ``ConfigurationError``, since either would let the wrong requests through.
    """
    if not is_config_file(path):
        policies = read_parquet(
            spark,
            f"{path}/{tables}_policies.parquet",
            "gate_policies",
            besides=_SETTINGS_SCHEMA,
        )
        return GatewayConfig(policies, read_table(spark, path, f"{tables}_routes"))
    document = read_config_file(spark, path)
    plugins = filter(
        _is_word_filter,
        (
            _resolve_behaviour(plugin, kinds or {})
            for plugin in required(document, "plugins")
        ),
    )
    policies = [
        _build_policy_row(policy_id, plugin)
        for policy_id, plugin in enumerate(plugins, start=1)
    ]
    if not policies:
        raise ConfigurationError(f"no plugin of {path} has config.words")
    routes = create_local_df(
        spark,
        [_build_route_row(route) for route in document.get("routes") or []],
        SCHEMAS["gate_routes"],
    )
    return GatewayConfig(
        create_local_df(
            spark, policies, f"{SCHEMAS['gate_policies']}, {_SETTINGS_SCHEMA}"
        ),
        routes,
    )


def _resolve_behaviour(plugin: dict, kinds: Mapping[str, Behaviour]) -> dict:
    """Return the plugin with its explicit or kind-derived behaviour. Unknown values are kept and rejected later."""
    required(plugin, "name")
    declared = plugin.get("behaviour") or plugin.get("kind") or plugin.get("plugin")
    return plugin | {"behaviour": declared and str(kinds.get(str(declared), declared))}


def _is_word_filter(plugin: dict) -> bool:
    if "words" in (plugin.get("config") or {}) or plugin["behaviour"] in list(
        Behaviour
    ):
        return True
    log.warning(
        "plugin %r: passed over, because it has no config.words", plugin["name"]
    )
    return False


def _build_route_row(route: dict) -> tuple:
    return required(route, "path"), validate_string_list(
        route.get("plugins"), "a route's plugins"
    )


def _build_policy_row(policy_id: int, plugin: dict) -> tuple:
    name = required(plugin, "name")
    conditions = [
        _parse_condition(condition or {}, name)
        for condition in plugin.get("conditions") or []
    ]
    if "words" not in required(plugin, "config"):
        raise ConfigurationError(f"'words' is missing from the config of {name!r}")
    config = {
        "words": validate_string_list(
            plugin["config"]["words"], f"the words of {name!r}"
        )
    }
    settings = plugin["behaviour"], validate_string_list(
        plugin.get("hooks"), f"the hooks of {name!r}"
    )
    return (
        policy_id,
        name,
        plugin.get("mode", ENFORCE),
        plugin.get("priority"),
        conditions,
        config,
        *settings,
    )


def _parse_condition(condition: dict, policy_name: str) -> dict:
    if not isinstance(condition, dict) or any(
        condition[field] for field in condition.keys() - CONDITION_COLUMNS
    ):
        raise ConfigurationError(
            f"a condition of {policy_name!r} can restrict only {', '.join(CONDITION_COLUMNS)}"
        )
    return {
        field: validate_string_list(condition.get(field), f"{field} of {policy_name!r}")
        for field in CONDITION_COLUMNS
    }


def load_policies(config: GatewayConfig) -> PolicySet:
    """Validate and compile a configuration.

    An unknown behaviour raises an error. A policy with an unknown mode, or attached only to other hooks, is logged and
    disabled; invalid words are logged and dropped. A policy referenced by routes applies only to those routes, and
    an unreferenced policy applies to all routes.
    """
    routes_by_name = defaultdict(set)
    for route in collect_configuration(config.routes, "the routes"):
        for name in route.plugins or []:
            routes_by_name[name].add(route.route_path)
    rows = collect_configuration(config.policies.drop("config"), "the policies")
    labels = {
        row.policy_id: f"policy {row.policy_id} ({row.policy_name})" for row in rows
    }
    words = collect_valid_lists(
        config.policies.select("policy_id", "config.words"), labels.get
    )
    return PolicySet(
        _compile_policy(
            row,
            labels[row.policy_id],
            words[row.policy_id],
            routes_by_name[row.policy_name],
        )
        for row in rows
    )


def _compile_policy(
    row: Row, label: str, words: list[str] | DataFrame, routes: set[str]
) -> Policy:
    mode = DISABLED
    if row.policy_mode not in MODES:
        log.warning(
            "%s: not applied, because its mode %r is unknown", label, row.policy_mode
        )
    elif row.hooks and PROMPT_HOOK not in row.hooks:
        log.warning(
            "%s: not applied, because its hooks %r lack %r",
            label,
            row.hooks,
            PROMPT_HOOK,
        )
    else:
        mode = row.policy_mode
    route_filter = {"route_path": sorted(routes)} if routes else {}
    return Policy(
        policy_id=row.policy_id,
        name=row.policy_name,
        words=words,
        mode=mode,
        priority=row.priority,
        conditions=[
            _condition_to_filters(condition) | route_filter
            for condition in row.conditions or [None]
        ],
        behaviour=Behaviour.LOWER_DEEP if row.behaviour is None else row.behaviour,
    )


def _condition_to_filters(condition: Row | None) -> dict[str, list[str]]:
    """Map request columns to their allowed values. A null condition, or a null or empty field, adds no filter."""
    return {
        column: condition[field]
        for field, column in CONDITION_COLUMNS.items()
        if condition and condition[field]
    }
