"""Compute a verdict for each request in a batch or streaming DataFrame. Payloads are never modified."""

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from textgate.functions.arrays import typed_literal
from textgate.functions.json_text import json_arguments, json_strings, json_views
from textgate.functions.matching import ListMatcher, Matcher, Words
from textgate.functions.names import unique_column_name
from textgate.functions.traversal import string_leaves, typed_arguments
from textgate.sources.request_files import classify_line_error, parse_line

ACCEPTED = "accepted"
REJECTED = "rejected"

# The violation that gateway clients expect on every rejected request.
VIOLATION = {
    "reason": "Prompt not allowed",
    "description": "A deny word was found in the prompt",
    "code": "deny",
}

_VIOLATION_TYPE = (
    "struct<reason:string, description:string, code:string, details:map<string,string>>"
)
VERDICT_SCHEMA = (
    f"continue_processing boolean, violation {_VIOLATION_TYPE}, verdict string"
)


class Behaviour(StrEnum):
    """Search depth and case sensitivity used to match a payload.

    ``LOWER_DEEP`` is case-insensitive and searches strings at any depth. ``LOWER_FLAT`` is case-insensitive and
    searches only top-level string arguments. ``EXACT_FLAT`` searches the same arguments case-sensitively, and also
    blocks a container argument if one of its direct array elements or object keys equals a word.
    """

    EXACT_FLAT = "exact_flat"
    LOWER_FLAT = "lower_flat"
    LOWER_DEEP = "lower_deep"

    @property
    def is_deep(self) -> bool:
        """Whether nested strings are searched."""
        return self is Behaviour.LOWER_DEEP

    @property
    def is_exact(self) -> bool:
        """Whether matching is case-sensitive and container members are compared with the words for equality."""
        return self is Behaviour.EXACT_FLAT


def verdict_name(rejected: Column) -> Column:
    """Map a boolean rejection flag to ``rejected`` or ``accepted``."""
    return F.when(rejected, REJECTED).otherwise(ACCEPTED)


def with_verdict(requests: DataFrame, rejected: Column) -> DataFrame:
    """Add the ``continue_processing``, ``violation`` (null unless rejected) and ``verdict`` columns."""
    violation = typed_literal({**VIOLATION, "details": {}}, _VIOLATION_TYPE)
    return requests.withColumns(
        {
            "continue_processing": ~rejected,
            "violation": F.when(rejected, violation),
            "verdict": verdict_name(rejected),
        }
    )


def gate(
    requests: DataFrame,
    words: Words | Matcher,
    *,
    behaviour: Behaviour = Behaviour.LOWER_DEEP,
    payload: str = "args",
) -> DataFrame:
    """Evaluate each request against ``words``, adding ``readable`` and the ``with_verdict`` columns.

    ``payload`` names a typed column or a JSON string column. Unparseable JSON is rejected and a null payload is
    accepted. The flat behaviours also add ``blocked_key``, the name of the first matching argument.
    """
    behaviour = Behaviour(behaviour)
    match_col = unique_column_name(requests, "found")
    if behaviour.is_deep:
        evaluated_df = requests.withColumn(
            match_col, Matcher.of(words).any_hit(payload_strings(requests, payload))
        )
        has_match = match_col
    else:
        evaluated_df = with_blocked_arguments(
            requests, words, behaviour=behaviour, payload=payload, name=match_col
        )
        evaluated_df = evaluated_df.withColumn("blocked_key", F.get(match_col, 0))
        has_match = F.array_size(match_col) > 0
    return with_verdict(
        evaluated_df.withColumn("readable", F.isnotnull(has_match)),
        F.coalesce(has_match, F.lit(True)),
    ).drop(match_col)


def with_blocked_arguments(
    requests: DataFrame,
    words: Words | Matcher,
    *,
    behaviour: Behaviour = Behaviour.LOWER_DEEP,
    payload: str = "args",
    name: str = "blocked_arguments",
) -> DataFrame:
    """Add an array column ``name`` with the names of the matching top-level arguments, in payload order.

    ``payload`` names a struct, map or JSON string column. The array is null only if the JSON cannot be parsed.
    """
    behaviour = Behaviour(behaviour)
    data_type = _get_data_type(requests, payload)
    if isinstance(data_type, StringType):
        arguments = json_arguments(
            payload, deep=behaviour.is_deep, members=behaviour.is_exact
        )
    else:
        arguments = typed_arguments(
            F.col(payload),
            data_type,
            deep=behaviour.is_deep,
            members=behaviour.is_exact,
        )
    arguments_col = unique_column_name(requests, "arguments")
    return (
        requests.withColumn(arguments_col, arguments)
        .withColumn(name, _matched_argument_names(arguments_col, words, behaviour))
        .drop(arguments_col)
    )


def gate_lines(
    lines: DataFrame, words: Words, *, behaviour: Behaviour = Behaviour.LOWER_DEEP
) -> DataFrame:
    """Evaluate each ``raw_line`` of a table or stream, adding ``prompt_id``, ``blocked_key`` and ``outcome``.

    Valid lines are ``accepted`` or ``rejected``. The rest are ``blank``, ``unreadable``, ``invalid`` or ``skipped``.
    """
    behaviour = Behaviour(behaviour)
    request_col = unique_column_name(lines, "request")
    parsed_df = lines.withColumn(
        request_col, parse_line(deep=behaviour.is_deep, members=behaviour.is_exact)
    )
    blocked_key = F.get(
        _matched_argument_names(f"{request_col}.arguments", words, behaviour), 0
    )
    evaluated_df = parsed_df.withColumns(
        {"prompt_id": F.col(request_col)["prompt_id"], "blocked_key": blocked_key}
    )
    outcome = F.coalesce(
        classify_line_error(F.col(request_col)),
        verdict_name(F.isnotnull("blocked_key")),
    )
    return evaluated_df.withColumn("outcome", outcome).drop(request_col)


def _matched_argument_names(
    arguments_col: str, words: Words | Matcher, behaviour: Behaviour
) -> Column:
    arguments = F.col(arguments_col)
    matcher = Matcher.of(words, case_sensitive=behaviour.is_exact)
    match_flags = matcher.each_hit(arguments["strings"])
    if behaviour.is_exact:
        match_flags = F.zip_with(
            match_flags,
            matcher.each_hit(arguments["members"], whole=True),
            lambda a, b: a | b,
        )
    return F.array_compact(
        F.zip_with(
            arguments["name"],
            match_flags,
            lambda name, is_match: F.when(is_match, name),
        )
    )


def with_blocking_lists(
    requests: DataFrame,
    matchers: Mapping[Behaviour, ListMatcher],
    *,
    payload: str = "args",
    prefix: str = "",
) -> DataFrame:
    """Add a ``prefix + behaviour`` column per behaviour, with the keys of its word lists that block the payload.

    The columns are null if the payload cannot be parsed. The payload is parsed once, and the extracted strings are
    never sent back to the JVM.
    """
    if all(behaviour.is_deep for behaviour in matchers):
        strings = payload_strings(requests, payload)
        return requests.withColumns(
            {
                prefix + behaviour: matcher.lists_in(strings)
                for behaviour, matcher in matchers.items()
            }
        )
    matches_col = unique_column_name(requests, "found")
    matches = F.col(matches_col)
    search_specs = {}
    output_columns = {}
    for behaviour, matcher in matchers.items():
        search_specs[behaviour.value] = (
            matcher,
            "deep" if behaviour.is_deep else "flat",
            False,
        )
        output_columns[prefix + behaviour] = matches[behaviour.value]
        if behaviour.is_exact:
            search_specs["equal"] = matcher, "members", True
            output_columns[prefix + behaviour] = F.array_union(
                matches[behaviour.value], matches["equal"]
            )
    matches_df = requests.withColumn(
        matches_col,
        ListMatcher.lists_in_fields(_payload_views(requests, payload), search_specs),
    )
    return matches_df.withColumns(output_columns).drop(matches_col)


def _payload_views(requests: DataFrame, payload: str) -> Column:
    """Extract the strings that each behaviour searches from a typed or JSON payload, in the ``json_views`` schema."""
    data_type = _get_data_type(requests, payload)
    if isinstance(data_type, StringType):
        return json_views(payload)
    top_level_args = typed_arguments(
        F.col(payload), data_type, deep=False, members=True
    )
    return F.struct(
        string_leaves(F.col(payload), data_type).alias("deep"),
        F.flatten(top_level_args["strings"]).alias("flat"),
        F.flatten(top_level_args["members"]).alias("members"),
    )


def payload_strings(requests: DataFrame, payload: str) -> Column:
    """Extract all strings from a typed or JSON payload. The result is null only if the JSON cannot be parsed."""
    data_type = _get_data_type(requests, payload)
    return (
        json_strings(payload)
        if isinstance(data_type, StringType)
        else string_leaves(F.col(payload), data_type)
    )


def _get_data_type(df: DataFrame, column: str) -> DataType:
    return df.select(column).schema[0].dataType
