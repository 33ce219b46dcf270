"""Apply multiple word lists together, each with its own mode, priority, scope and behaviour."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from textgate.errors import ConfigurationError
from textgate.functions.arrays import typed_literal
from textgate.functions.matching import ListMatcher
from textgate.functions.names import unique_column_name
from textgate.operators.gate import (
    VIOLATION,
    Behaviour,
    with_blocking_lists,
    with_verdict,
)
from textgate.sources.tables import ABSENT_FROM

ENFORCE = "enforce"
PERMISSIVE = "permissive"
DISABLED = "disabled"
MODES = (ENFORCE, PERMISSIVE, DISABLED)

AUDIT = "audit"

# The error that gateway clients receive for a blocked request.
BLOCK_MESSAGE = (
    "Pre prompting fetch blocked by plugin {name}: {code} - {reason} ({description})"
)

_POLICY_TYPE = """struct<
    policy_id:bigint, enforcing:boolean, has_words:boolean, message:string,
    conditions:array<map<string,array<string>>>>"""


@dataclass(frozen=True)
class Policy:
    """A word list and the rules for applying it.

    An enforcing policy blocks matching requests, a permissive one only flags them, and a disabled one is not evaluated.
    Policies are ordered by ascending priority with nulls last, then by ``policy_id``. A condition maps column names to
    allowed values, where an empty collection allows any value. The policy applies to a request that fully satisfies at
    least one condition, or to every request if it has no conditions. A null in a request never matches a listed value.
    """

    policy_id: int
    name: str
    words: Sequence[str] | DataFrame
    mode: str = ENFORCE
    priority: int | None = None
    conditions: Sequence[Mapping[str, Collection[str]]] = ()
    behaviour: Behaviour = Behaviour.LOWER_DEEP

    def __post_init__(self):
        if self.mode not in MODES:
            raise ConfigurationError(
                f"policy {self.name!r} has the unknown mode {self.mode!r}"
            )
        if self.behaviour not in list(Behaviour):
            raise ConfigurationError(
                f"policy {self.name!r} has the unknown behaviour {self.behaviour!r}"
            )
        if any(
            isinstance(allowed, str)
            for condition in self.conditions
            for allowed in condition.values()
        ):
            raise ConfigurationError(
                f"a condition of policy {self.name!r} has one string in place of a list of them"
            )


class PolicySet:
    """A gateway configuration compiled into one automaton per behaviour and one array literal of the active policies.

    Each payload is read once and the query plan size stays constant, regardless of the number of policies.
    """

    def __init__(self, policies: Iterable[Policy]):
        self.policies = list(policies)
        if len({policy.policy_id for policy in self.policies}) < len(self.policies):
            raise ConfigurationError("two policies have the same policy_id")
        active = [policy for policy in self.policies if policy.mode != DISABLED]
        active.sort(
            key=lambda policy: (
                policy.priority is None,
                policy.priority or 0,
                policy.policy_id,
            )
        )
        self._scoped = {
            column: policy.name
            for policy in reversed(active)
            for condition in _get_active_conditions(policy)
            for column in condition
        }
        self.scope_columns = sorted(self._scoped)
        lists_by_behaviour = defaultdict(dict)
        for rank, policy in enumerate(active):
            lists_by_behaviour[Behaviour(policy.behaviour)][rank] = policy.words
        self._matchers = {
            behaviour: ListMatcher(word_lists, case_sensitive=behaviour.is_exact)
            for behaviour, word_lists in lists_by_behaviour.items()
        }
        self._all_ranks = typed_literal(list(range(len(active))), "array<int>")
        self._active = typed_literal(
            [_policy_to_dict(policy) for policy in active], f"array<{_POLICY_TYPE}>"
        )

    def bind(self, requests: DataFrame) -> None:
        """Validate the scope columns against the schema of ``requests`` before any data is read.

        A condition never matches a request whose scope column is null. A column that is missing, null-filled by the
        reader, or not comparable with the allowed values would therefore silently disable the policy.
        """
        fields = {field.name.lower(): field for field in requests.schema}
        for column, policy_name in self._scoped.items():
            field = fields.get(column.lower().partition(".")[0])
            if field is None:
                reason = f"the requests have only {', '.join(requests.columns)}"
            elif ABSENT_FROM in field.metadata:
                reason = f"{field.metadata[ABSENT_FROM]} lacks it"
            elif not isinstance(
                data_type := requests.select(column).schema[0].dataType, AtomicType
            ):
                reason = f"it is of the type {data_type.simpleString()}"
            else:
                continue
            raise ConfigurationError(
                f"policy {policy_name!r} is scoped by the column {column}, but {reason}"
            )

    def with_triggered(
        self, requests: DataFrame, output_col: str, *, payload: str = "args"
    ) -> DataFrame:
        """Add the sorted ranks of the active policies that match the payload, ignoring scope.

        An unparseable payload triggers every active policy.
        """
        self.bind(requests)
        prefix = "_" * max(map(len, requests.columns))
        behaviour_cols = [prefix + behaviour for behaviour in self._matchers]
        ranks = F.sort_array(F.concat(F.array(), *behaviour_cols).cast("array<int>"))
        evaluated_df = with_blocking_lists(
            requests, self._matchers, payload=payload, prefix=prefix
        )
        return evaluated_df.withColumn(
            output_col, F.coalesce(ranks, self._all_ranks)
        ).drop(*behaviour_cols)

    def applying(self, ranks: Column | None = None) -> Column:
        """Return the active policies that apply to the row in priority order, optionally restricted to ``ranks``.

        Each element is a ``struct<policy_id, enforcing, has_words, message, conditions>``.
        """
        policies = (
            self._active
            if ranks is None
            else F.transform(ranks, lambda rank: self._active[rank])
        )
        return F.filter(
            policies, lambda policy: F.exists(policy["conditions"], self._is_met)
        )

    def _is_met(self, condition: Column) -> Column:
        predicates = [
            condition[column].isNull()
            | F.array_contains(condition[column], F.col(column).cast("string"))
            for column in self.scope_columns
        ]
        return reduce(and_, predicates, F.lit(True))


def _get_active_conditions(policy: Policy) -> list[dict[str, list[str]]]:
    return [
        {column: list(allowed) for column, allowed in condition.items() if allowed}
        for condition in policy.conditions
    ]


def _policy_to_dict(policy: Policy) -> dict:
    return {
        "policy_id": policy.policy_id,
        "enforcing": policy.mode == ENFORCE,
        "has_words": bool(policy.words),
        "message": BLOCK_MESSAGE.format(name=policy.name, **VIOLATION),
        "conditions": _get_active_conditions(policy) or [{}],
    }


def enforcing(policies: Column) -> Column:
    """Filter the ``policies`` array to those in enforce mode."""
    return F.filter(policies, lambda policy: policy["enforcing"])


def apply_policies(
    requests: DataFrame, policies: PolicySet, *, payload: str = "args"
) -> DataFrame:
    """Evaluate each request of a table or stream against a policy set.

    Adds the ``with_verdict`` columns, ``blocked_by`` and ``message`` from the first matching enforcing policy, and
    ``flagged_by``: the IDs of all matching permissive policies in ascending order, even if the request is blocked.
    """
    triggered_col = unique_column_name(requests, "triggered")
    hits_col = unique_column_name(requests, "hits")
    blocking_policy = F.get(enforcing(F.col(hits_col)), 0)
    evaluated_df = (
        policies.with_triggered(requests, triggered_col, payload=payload)
        .withColumn(hits_col, policies.applying(F.col(triggered_col)))
        .withColumns(
            {
                "blocked_by": blocking_policy["policy_id"],
                "flagged_by": F.sort_array(
                    F.filter(hits_col, lambda policy: ~policy["enforcing"])["policy_id"]
                ),
                "message": blocking_policy["message"],
            }
        )
    )
    return with_verdict(evaluated_df, F.col("blocked_by").isNotNull()).drop(
        triggered_col, hits_col
    )


def with_audit_rows(evaluated_df: DataFrame, *, payload: str = "args") -> DataFrame:
    """Route the rows from ``apply_policies`` with an ``output`` column, so one write can produce all three outputs.

    Each request is routed to ``accepted`` or ``rejected``. Each permissive match adds an ``audit`` row with the
    policy ID in ``flagged_policy`` and a null payload.
    """
    policy_ids = F.array_prepend(F.col("flagged_by"), F.lit(None).cast("bigint"))
    is_request = F.col("flagged_policy").isNull()
    return evaluated_df.withColumn("flagged_policy", F.explode(policy_ids)).withColumns(
        {
            payload: F.when(is_request, F.col(payload)),
            "output": F.when(is_request, F.col("verdict")).otherwise(AUDIT),
        }
    )
