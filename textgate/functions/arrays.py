"""Array expression helpers that have no built-in Spark equivalent."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single typed literal, rather than one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` bound to a variable, so it is not re-evaluated per element inside a lambda."""
    return F.transform(F.array(value), func)[0]


def empty_string_array() -> Column:
    """The empty ``array<string>``."""
    return F.array().cast("array<string>")


def array_sum(numbers: Column | str) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def is_non_empty(array: Column | str) -> Column:
    """Return whether ``array`` has at least one element. The result is never null."""
    return F.coalesce(F.size(array) > 0, F.lit(False))
