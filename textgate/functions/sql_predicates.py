"""Register a word list as named SQL predicates, in the two forms described in ``Matcher.register``.

The native JSON predicates rely on Spark's parser. Payloads that exceed its limits (1,000 nesting levels, or 1,000
digits in a number) are treated as unparseable and therefore blocked.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import is_variant
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
    VariantVal,
)

from textgate.functions.json_text import (
    extract_from_json_batch,
    make_string_extractor,
    strings_of,
)
from textgate.functions.scanner import Scanner
from textgate.functions.traversal import (
    NEXT_STRING_VALUE_PATTERN,
    TEXT_TYPES,
    can_contain_strings,
)

_EMPTY_STRING_ARRAY_SQL = "CAST(array() AS ARRAY<STRING>)"
_OBJECT = MapType(StringType(), VariantType())
_ARRAY = ArrayType(VariantType())


def register_scanner(spark: SparkSession, name: str, scanner: Scanner) -> None:
    """Register the predicates as Arrow UDFs, which infer the input type from each batch."""
    extractor = make_string_extractor()

    def make_typed_predicate(max_depth: int | None) -> Callable[[pa.Array], pa.Array]:
        def is_hit(values: pa.Array) -> pa.Array:
            hit_mask = np.zeros(len(values), bool)
            for row_indices, texts in _iter_arrow_strings(
                values, np.arange(len(values)), max_depth
            ):
                hit_mask[row_indices[scanner.hit_places(texts)]] = True
            return pa.array(hit_mask)

        return is_hit

    def is_json_hit(payloads: pa.Array) -> pa.Array:
        return scanner.any_hit(extractor.strings(payloads)).fill_null(True)

    def is_argument_hit(payloads: pa.Array) -> pa.Array:
        top_level_strings = extract_from_json_batch(
            payloads,
            lambda value: _get_direct_strings(type(value) is dict and value),
            pa.list_(pa.string()),
        )
        return scanner.any_hit(top_level_strings).fill_null(True)

    predicates = {
        "": make_typed_predicate(None),
        "_flat": make_typed_predicate(1),
        "_json": is_json_hit,
        "_json_flat": is_argument_hit,
    }
    for suffix, predicate in predicates.items():
        spark.udf.register(name + suffix, F.arrow_udf(predicate, "boolean"))


def create_sql_functions(
    spark: SparkSession,
    name: str,
    patterns: Sequence[str],
    case_sensitive: bool,
    payload_type: str,
) -> None:
    """Create the predicates as SQL UDFs that use only built-in functions."""
    words_sql = (
        f"CAST(array({', '.join(map(_to_sql_literal, patterns))}) AS ARRAY<STRING>)"
    )

    def build_hit_sql(strings: str) -> str:
        normalized = (
            strings if case_sensitive else f"transform({strings}, each -> lower(each))"
        )
        return f"coalesce(exists({normalized}, each -> exists({words_sql}, word -> contains(each, word))), false)"

    # Spark's parser stops after the first value. Requiring both wrapped forms to parse rules out trailing content.
    parsed_in_array, parsed_in_object = (
        f"try_parse_json('{start}' || payload || '{end}')"
        for start, end in ("[]", ('{"v":', "}"))
    )
    is_unparseable = f"NOT is_valid_utf8(payload) OR {parsed_in_array} IS NULL OR {parsed_in_object} IS NULL"
    arguments = (
        f"try_variant_get({parsed_in_object}, '$.v', '{_OBJECT.simpleString()}')"
    )

    def build_json_hit_sql(strings: str) -> str:
        return f"CASE WHEN payload IS NULL THEN false WHEN {is_unparseable} THEN true ELSE {build_hit_sql(strings)} END"

    data_type = DataType.fromDDL(payload_type)
    definitions = {
        "": (
            payload_type,
            build_hit_sql(_string_leaves_sql("payload", data_type, None)),
        ),
        "_flat": (
            payload_type,
            build_hit_sql(_string_leaves_sql("payload", data_type, 1)),
        ),
        "_json": ("string", build_json_hit_sql(_json_strings_sql("payload"))),
        "_json_flat": (
            "string",
            build_json_hit_sql(_string_leaves_sql(arguments, _OBJECT, 1)),
        ),
    }
    for suffix, (param_type, body) in definitions.items():
        # Drop first, because OR REPLACE does not replace a Python UDF.
        spark.sql(
            f"DROP TEMPORARY FUNCTION IF EXISTS {(function_name := _quote_identifier(name + suffix))}"
        )
        spark.sql(
            f"CREATE TEMPORARY FUNCTION {function_name}(payload {param_type}) RETURNS BOOLEAN RETURN {body}"
        )


def _iter_arrow_strings(
    values: pa.Array, row_indices: np.ndarray, max_depth: int | None
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(row_indices, strings)`` for each string array nested at most ``max_depth`` levels deep in ``values``."""
    arrow_type = values.type
    child_depth = None if max_depth is None else max_depth - 1
    if pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type):
        yield row_indices, values
    elif pa.types.is_struct(arrow_type) and is_variant(arrow_type):
        decoded = (
            value and VariantVal(**value).toPython() for value in values.to_pylist()
        )
        extract = (
            strings_of
            if max_depth is None
            else (
                _get_direct_strings
                if max_depth
                else lambda value: _get_direct_strings([value])
            )
        )
        yield from _iter_arrow_strings(
            pa.array(map(extract, decoded), pa.list_(pa.string())), row_indices, None
        )
    elif max_depth == 0:
        return
    elif pa.types.is_struct(arrow_type):
        for field in values.flatten():
            yield from _iter_arrow_strings(field, row_indices, child_depth)
    elif pa.types.is_nested(arrow_type):
        is_map = pa.types.is_map(arrow_type)
        lists = values.view(pa.list_(arrow_type.field(0))) if is_map else values
        items = lists.flatten().field(1) if is_map else lists.flatten()
        yield from _iter_arrow_strings(
            items,
            np.repeat(row_indices, lists.value_lengths().fill_null(0).to_numpy()),
            child_depth,
        )


def _get_direct_strings(value: object) -> list[str]:
    items = (
        value.values()
        if type(value) is dict
        else value if type(value) is list else [value]
    )
    return [item for item in items if type(item) is str]


def _string_leaves_sql(value: str, data_type: DataType, max_depth: int | None) -> str:
    """Build the SQL equivalent of ``traversal.string_leaves``."""
    child_depth = None if max_depth is None else max_depth - 1
    if not can_contain_strings(data_type, max_depth):
        return _EMPTY_STRING_ARRAY_SQL
    if isinstance(data_type, TEXT_TYPES):
        return f"array(CAST({value} AS STRING))"
    if isinstance(data_type, VariantType) and max_depth is None:
        return _json_strings_sql(f"to_json({value})")
    if isinstance(data_type, VariantType):
        scalar_sql = f"array(if(startswith(to_json({value}), '\"'), CAST({value} AS STRING), NULL))"
        nested_sql = (
            _string_leaves_sql(
                f"try_cast({value} AS {container.simpleString()})", container, max_depth
            )
            for container in (_OBJECT, _ARRAY)
        )
        return f"concat({scalar_sql}, {', '.join(nested_sql)})"
    if isinstance(data_type, StructType):
        fields = (
            _string_leaves_sql(
                f"{value}.{_quote_identifier(field.name)}", field.dataType, child_depth
            )
            for field in data_type
        )
        return f"concat({', '.join(fields)})"
    is_map = isinstance(data_type, MapType)
    items, item_type = (
        (f"map_values({value})", data_type.valueType)
        if is_map
        else (value, data_type.elementType)
    )
    return f"coalesce(flatten(transform({items}, item -> {_string_leaves_sql('item', item_type, child_depth)})), {_EMPTY_STRING_ARRAY_SQL})"


def _json_strings_sql(text: str) -> str:
    quoted = f"array_join(regexp_extract_all({text}, {_to_sql_literal(NEXT_STRING_VALUE_PATTERN)}, 1), ',')"
    return f"coalesce(from_json('[' || {quoted} || ']', 'array<string>'), {_EMPTY_STRING_ARRAY_SQL})"


def _to_sql_literal(text: str) -> str:
    """Quote plain words, and hex-encode other text so parser settings and variable substitution cannot alter it."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ]*", text)
        else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
