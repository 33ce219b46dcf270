"""Screen the columns of any batch or streaming DataFrame, without shuffling it or running a job on it.

Spark does not push later filters down through a screen, so filter the DataFrame before screening it.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.json_text import json_strings
from textgate.functions.matching import ListMatcher, Matcher, Words
from textgate.functions.names import unique_column_name
from textgate.functions.traversal import column_strings

# Match criteria: a list or table of words, a compiled matcher, or a custom predicate on a single string.
StringTest = Words | Matcher | Callable[[Column], Column]
Columns = str | Sequence[str]


def _any_hit(strings: Column, test: StringTest) -> Column:
    if callable(test):
        return F.exists(
            strings,
            lambda text: text.isNotNull() & F.coalesce(test(text), F.lit(False)),
        )
    return (test if isinstance(test, Matcher) else Matcher(test)).any_hit(strings)


def is_blocked(
    df: DataFrame, columns: Columns, test: StringTest, *, deep: bool = True
) -> Column:
    """Return a non-null boolean column that is true if any string in ``columns`` matches ``test``.

    The columns may contain arbitrarily nested structs, arrays, maps and variants. If ``deep`` is false, only a
    column's own text or its top-level string values are tested.
    """
    return _any_hit(column_strings(df, columns, deep=deep), test)


def flag(
    df: DataFrame,
    columns: Columns,
    test: StringTest,
    *,
    deep: bool = True,
    name: str = "blocked",
) -> DataFrame:
    """Add the result of ``is_blocked`` as the column ``name``."""
    return df.withColumn(name, is_blocked(df, columns, test, deep=deep))


def keep_blocked(
    df: DataFrame, columns: Columns, test: StringTest, *, deep: bool = True
) -> DataFrame:
    """Return the rows where ``is_blocked`` is true."""
    blocked_col = unique_column_name(df, "blocked")
    return (
        flag(df, columns, test, deep=deep, name=blocked_col)
        .filter(F.col(blocked_col))
        .drop(blocked_col)
    )


def keep_clean(
    df: DataFrame, columns: Columns, test: StringTest, *, deep: bool = True
) -> DataFrame:
    """Return the rows where ``is_blocked`` is false, the complement of ``keep_blocked``."""
    blocked_col = unique_column_name(df, "blocked")
    return (
        flag(df, columns, test, deep=deep, name=blocked_col)
        .filter(~F.col(blocked_col))
        .drop(blocked_col)
    )


def flag_json(
    df: DataFrame,
    column: str,
    test: StringTest,
    *,
    on_unreadable: Literal["block", "pass"] = "block",
    name: str = "blocked",
) -> DataFrame:
    """Screen every string value in a JSON string column, adding ``readable`` and the flag column ``name``.

    Unparseable JSON cannot be verified as clean, so it is blocked unless ``on_unreadable`` is ``"pass"``. A null
    payload is treated as readable and clean.
    """
    if on_unreadable not in ("block", "pass"):
        raise ValueError(
            f"on_unreadable must be 'block' or 'pass', not {on_unreadable!r}"
        )
    match_col = unique_column_name(df, "hit_if_readable")
    output_columns = {
        "readable": F.isnotnull(match_col),
        name: F.coalesce(match_col, F.lit(on_unreadable == "block")),
    }
    return (
        df.withColumn(match_col, _any_hit(json_strings(column), test))
        .withColumns(output_columns)
        .drop(match_col)
    )


def list_matrix(
    df: DataFrame,
    columns: Columns,
    word_lists: Mapping[str, Words],
    *,
    deep: bool = True,
) -> DataFrame:
    """Return one row per input row and word list, with ``list_name`` and ``blocked``. The text is scanned only once."""
    matcher = ListMatcher(word_lists)
    matched_lists_col = unique_column_name(df, "lists_hit")
    evaluated_df = df.withColumn(
        matched_lists_col, matcher.lists_in(column_strings(df, columns, deep=deep))
    )
    exploded_df = evaluated_df.withColumn("list_name", F.explode(matcher.all_lists()))
    return exploded_df.withColumn(
        "blocked", F.array_contains(matched_lists_col, F.col("list_name"))
    ).drop(matched_lists_col)
