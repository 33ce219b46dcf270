"""Strict parsing of schemaless JSON payloads.

A payload is *invalid* if it does not conform to RFC 8259 or contains an object with duplicate keys. Spark's built-in
parsers stop after the first value and ignore trailing content, which would let that text bypass screening, so payloads
are parsed here instead, in Arrow batches. A matcher applied directly to ``json_strings`` runs in the same Python call,
so the decoded strings are never serialized back to the JVM.

Unless noted otherwise, functions return null for an invalid payload and treat a null payload as the JSON value
``null``. There is no limit on nesting depth.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from textgate.functions.json_grammar import (
    NOT_JSON,
    WHITESPACE,
    JsonParseError,
    parse_json_iteratively,
)
from textgate.functions.json_shapes import JsonStringExtractor, encodable

ARGUMENTS_TYPE = (
    "array<struct<name:string, strings:array<string>, members:array<string>>>"
)


def extract_from_json(
    payload: Column | str, extract: Callable[[Any], Any], return_type: str
) -> Column:
    """Parse each payload and apply ``extract``, which must return lists for arrays and tuples for structs."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def parse_json(payloads: pa.Array) -> pa.Array:
        return extract_from_json_batch(payloads, extract, arrow_type)

    # Mark as nondeterministic to prevent filter pushdown past the UDF, which would parse every payload twice.
    return F.arrow_udf(parse_json, spark_type).asNondeterministic()(payload)


def extract_from_json_batch(
    payloads: pa.Array, extract: Callable[[Any], Any], result_type: pa.DataType
) -> pa.Array:
    """Evaluate ``extract_from_json`` on a single Arrow batch."""
    decoder, results = _strict_decoder(), []
    for raw in payloads.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
        try:
            value = None if raw is None else _parse(decoder, raw)
        except ValueError:
            results.append(None)
        else:
            results.append(extract(value))
    try:
        return pa.array(results, result_type)
    except UnicodeEncodeError:
        return pa.array(_make_encodable(results), result_type)


def unreadable_cause(payload: Column | str) -> Column:
    """Return the reason a payload is invalid, as reported by ``JsonParseError``, or null if it is valid."""

    def get_parse_error(decoder: json.JSONDecoder, raw: bytes | None) -> str | None:
        with suppress(ValueError):
            _parse(decoder, b"null" if raw is None else raw)
            return None
        try:
            parse_json_iteratively(raw.decode())
        except UnicodeDecodeError:
            return NOT_JSON
        except JsonParseError as error:
            return error.args[0]

    def find_causes(payloads: pa.Array) -> pa.Array:
        decoder = _strict_decoder()
        return pa.array(
            [
                get_parse_error(decoder, raw)
                for raw in payloads.cast(pa.large_binary()).to_pylist()
            ],
            pa.string(),
        )

    return F.arrow_udf(find_causes, "string").asNondeterministic()(payload)


def json_strings(payload: Column | str) -> Column:
    """Return the decoded string values at any depth, in document order. Object keys are excluded."""
    extractor = make_string_extractor()
    return F.arrow_udf(
        lambda payloads: extractor.strings(payloads), "array<string>"
    ).asNondeterministic()(payload)


def is_valid_json(payload: Column | str) -> Column:
    """Return whether a payload is null or strictly valid JSON. The result is never null."""
    extractor = make_string_extractor()
    return F.arrow_udf(
        lambda payloads: extractor.strings(payloads).is_valid(), "boolean"
    ).asNondeterministic()(payload)


def make_string_extractor() -> JsonStringExtractor:
    """Create an extractor that computes ``json_strings`` for Arrow batches and can be serialized to executors."""
    decoder_cache = []

    def parse(raw: bytes) -> Any:
        # The decoder cannot be pickled, so create it lazily on first use.
        if not decoder_cache:
            decoder_cache.append(_strict_decoder())
        return _parse(decoder_cache[0], raw)

    return JsonStringExtractor(parse, strings_of)


def json_strings_and_keys(payload: Column | str) -> Column:
    """Return ``struct<strings, keys>``: the string values in document order and the object keys, both at any depth."""

    def extract(value: Any) -> tuple:
        keys = [
            key
            for level in _iter_levels(value)
            for item in level
            if type(item) is dict
            for key in item
        ]
        return strings_of(value), keys

    return extract_from_json(
        payload, extract, "struct<strings:array<string>, keys:array<string>>"
    )


def json_arguments(
    payload: Column | str, *, deep: bool, members: bool = False
) -> Column:
    """Return the top-level fields of a JSON object, in document order, as ``array<struct<name, strings, members>>``.

    ``strings`` contains the value if it is a string or, with ``deep``, all strings nested in it. With ``members``, that
    field contains an array's direct string elements or an object's direct keys. Non-object payloads have no arguments.
    """
    return extract_from_json(
        payload,
        lambda value: extract_arguments(value, deep=deep, members=members),
        ARGUMENTS_TYPE,
    )


def json_views(payload: Column | str) -> Column:
    """Return ``struct<deep, flat, members>``: all strings, top-level field strings, and top-level container members."""

    def extract(value: Any) -> tuple:
        top_level = value.values() if type(value) is dict else ()
        flat = [item for item in top_level if type(item) is str]
        return (
            strings_of(value),
            flat,
            [member for item in top_level for member in _members(item)],
        )

    return extract_from_json(
        payload,
        extract,
        "struct<deep:array<string>, flat:array<string>, members:array<string>>",
    )


def json_located_strings(payload: Column | str) -> Column:
    """Return every string value with its JSON Pointer (RFC 6901), as ``array<struct<pointer, depth, text>>``."""

    def extract(value: Any) -> list:
        results, path, stack = [], [], [(0, "", value)]
        while stack:
            depth, token, item = stack.pop()
            path[depth:] = [token]
            if type(item) is str:
                results.append(("/".join(path), depth, item))
            elif type(item) is dict:
                tokens = (key.replace("~", "~0").replace("/", "~1") for key in item)
                stack += [
                    (depth + 1, token, child)
                    for token, child in zip(tokens, item.values())
                ]
            elif type(item) is list:
                stack += [
                    (depth + 1, str(index), child) for index, child in enumerate(item)
                ]
        return results

    return extract_from_json(
        payload, extract, "array<struct<pointer:string, depth:int, text:string>>"
    )


def json_string_lengths(payload: Column | str) -> Column:
    """Return ``struct<is_object, by_depth>``, where ``by_depth[d]`` lists the string lengths at nesting depth ``d``."""

    def extract(value: Any) -> tuple:
        return type(value) is dict, [
            [len(item) for item in level if type(item) is str]
            for level in _iter_levels(value)
        ]

    return extract_from_json(
        payload, extract, "struct<is_object:boolean, by_depth:array<array<int>>>"
    )


def extract_arguments(value: Any, *, deep: bool, members: bool) -> list[tuple]:
    """Compute the ``json_arguments`` result for a parsed JSON value."""

    def build_argument(name: str, item: Any) -> tuple:
        if type(item) is str:
            return name, [item], []
        return name, strings_of(item) if deep else [], _members(item) if members else []

    return (
        [build_argument(name, item) for name, item in value.items()]
        if type(value) is dict
        else []
    )


def strings_of(value: Any) -> list[str]:
    """Return the string values in a parsed JSON value, in document order."""
    strings, stack = [], [value]
    while stack:
        item = stack.pop()
        item_type = type(item)
        if item_type is str:
            strings.append(item)
        elif item_type is dict:
            stack += item.values()
        elif item_type is list:
            stack += item
    strings.reverse()
    return strings


def _iter_levels(value: Any) -> Iterator[list]:
    """Yield the values at each nesting depth, breadth-first from the root."""
    level = [value]
    while level:
        yield level
        next_level = []
        for item in level:
            if type(item) is dict:
                next_level += item.values()
            elif type(item) is list:
                next_level += item
        level = next_level


def _members(item: Any) -> list[str]:
    return (
        [member for member in item if type(member) is str]
        if type(item) in (list, dict)
        else []
    )


def _strict_decoder() -> json.JSONDecoder:
    # Numeric values are unused, so parse integers as float, which unlike int has no digit limit.
    return json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys,
        parse_constant=_reject_constant,
        parse_int=float,
    )


def _parse(decoder: json.JSONDecoder, raw: bytes) -> Any:
    text = raw.decode().strip(WHITESPACE)
    try:
        value, end = decoder.raw_decode(text)
    except RecursionError:
        return parse_json_iteratively(text)
    if end < len(text):
        raise ValueError("text follows the value")
    return value


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object repeats a key")
    return members


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _make_encodable(result: Any) -> Any:
    if isinstance(result, str):
        return encodable(result)
    return (
        type(result)(map(_make_encodable, result))
        if isinstance(result, (list, tuple))
        else result
    )
