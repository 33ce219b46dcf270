"""Extract string values from typed columns.

The schema is traversed once, when the query is built, and compiled to array functions, with no explode, shuffle or
Python UDF. Map keys, field names and non-string values are never treated as text, and fields without text are never read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructType,
    VarcharType,
    VariantType,
)

from textgate.functions.arrays import empty_string_array
from textgate.functions.json_text import ARGUMENTS_TYPE

TEXT_TYPES = (StringType, CharType, VarcharType)

# Match the next JSON string value, resuming at the end of the last match and skipping punctuation, numbers and keys.
_QUOTED_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NEXT_STRING_VALUE_PATTERN = (
    rf'\G[^"]*+(?:{_QUOTED_STRING_PATTERN}\s*+:[^"]*+)*+({_QUOTED_STRING_PATTERN})'
)


def column_strings(
    df: DataFrame, columns: str | Sequence[str], *, deep: bool = True
) -> Column:
    """Collect the strings from one or more columns of ``df`` into a single non-null array.

    If ``deep`` is false, only string columns and top-level string values are included; nested containers are skipped.
    """
    names = [columns] if isinstance(columns, str) else list(columns)
    fields = df.select(*names).schema
    max_depth = None if deep else 1
    return _concat_arrays(
        [
            string_leaves(F.col(name), field.dataType, max_depth)
            for name, field in zip(names, fields)
        ]
    )


def string_leaves(
    value: Column, data_type: DataType, max_depth: int | None = None
) -> Column:
    """Return the strings at most ``max_depth`` levels deep in ``value``, as a non-null array that may contain nulls."""
    if not can_contain_strings(data_type, max_depth):
        return empty_string_array()
    if isinstance(data_type, TEXT_TYPES):
        return F.array(value.cast("string"))
    if isinstance(data_type, VariantType):
        return _variant_strings(value, max_depth)
    child_depth = None if max_depth is None else max_depth - 1
    if isinstance(data_type, StructType):
        fields = [
            field
            for field in data_type
            if can_contain_strings(field.dataType, child_depth)
        ]
        return _concat_arrays(
            [
                string_leaves(value[field.name], field.dataType, child_depth)
                for field in fields
            ]
        )
    items = F.map_values(value) if isinstance(data_type, MapType) else value
    (item_type,) = _child_types(data_type)
    if item_type != StringType():
        items = F.flatten(
            F.transform(items, lambda item: string_leaves(item, item_type, child_depth))
        )
    return F.coalesce(items, empty_string_array())


def typed_arguments(
    payload: Column, data_type: DataType, *, deep: bool, members: bool = False
) -> Column:
    """Convert struct fields or map entries to ``array<struct<name, strings, members>>``, preserving their order.

    ``strings`` holds the value if it is a string, or all nested strings if ``deep`` is set. If ``members`` is set, that
    field holds the value's top-level string elements (array), keys (map) or field names (struct).
    """

    def build_argument(name: Column, value: Column, value_type: DataType) -> Column:
        return F.struct(
            name.cast("string").alias("name"),
            string_leaves(value, value_type, None if deep else 0).alias("strings"),
            (_members(value, value_type) if members else empty_string_array()).alias(
                "members"
            ),
        )

    if isinstance(data_type, StructType):
        arguments = F.array(
            *(
                build_argument(F.lit(field.name), payload[field.name], field.dataType)
                for field in data_type
            )
        )
    elif isinstance(data_type, MapType):
        entries = F.map_entries(payload)
        arguments = F.transform(
            entries,
            lambda entry: build_argument(
                entry["key"], entry["value"], data_type.valueType
            ),
        )
    else:
        raise TypeError(
            f"only structs and maps have named arguments, not {data_type.simpleString()}"
        )
    return F.coalesce(arguments, F.array().cast(ARGUMENTS_TYPE))


def _members(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return string_leaves(value, data_type, 1)
    if isinstance(data_type, MapType):
        return string_leaves(F.map_keys(value), ArrayType(data_type.keyType), 1)
    if isinstance(data_type, StructType):
        return F.when(value.isNotNull(), F.lit(data_type.fieldNames())).otherwise(
            empty_string_array()
        )
    return empty_string_array()


def _variant_strings(value: Column, max_depth: int | None) -> Column:
    if max_depth is None:
        quoted = F.regexp_extract_all(
            F.to_json(value), F.lit(NEXT_STRING_VALUE_PATTERN), 1
        )
        decoded = F.from_json(
            F.concat(F.lit("["), F.array_join(quoted, ","), F.lit("]")), "array<string>"
        )
        return F.coalesce(decoded, empty_string_array())
    scalar_strings = F.array(
        F.when(F.to_json(value).startswith('"'), value.cast("string"))
    )
    containers = (
        [MapType(StringType(), VariantType()), ArrayType(VariantType())]
        if max_depth
        else []
    )
    return _concat_arrays(
        [
            scalar_strings,
            *(
                string_leaves(value.try_cast(container), container, max_depth)
                for container in containers
            ),
        ]
    )


def _child_types(data_type: DataType) -> list[DataType]:
    if isinstance(data_type, StructType):
        return [field.dataType for field in data_type]
    if isinstance(data_type, MapType):
        return [data_type.valueType]
    return [data_type.elementType] if isinstance(data_type, ArrayType) else []


def can_contain_strings(data_type: DataType, max_depth: int | None) -> bool:
    """Return whether a value of this type can contain a string at most ``max_depth`` levels deep."""
    if isinstance(data_type, (*TEXT_TYPES, VariantType)):
        return True
    child_depth = None if max_depth is None else max_depth - 1
    return max_depth != 0 and any(
        can_contain_strings(child, child_depth) for child in _child_types(data_type)
    )


def _concat_arrays(arrays: list[Column]) -> Column:
    return F.concat(*arrays) if arrays else empty_string_array()
