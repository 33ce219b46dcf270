import pytest
from pyspark.sql import functions as F

from tests.support import rows
from textgate import Matcher, flag, flag_json, keep_blocked, keep_clean, list_matrix
from textgate.sources.tables import create_local_df

WORDS = ["spam", "1", "true"]

# Each case is (data type, value, blocked by deep screen, blocked by flat screen).
TYPED_CASES = [
    ("string", "SPAM", True, True),
    ("int", 1, False, False),
    ("binary", b"spam", False, False),
    ("array<string>", ["ok", None, "spam"], True, True),
    ("array<string>", None, False, False),
    ("array<array<string>>", [None, ["spam"]], True, False),
    ("map<string,string>", {"spam": "ok"}, False, False),
    ("map<int,array<struct<a:string>>>", {1: None, 2: [None, ("spam",)]}, True, False),
    ("struct<spam:int, b:boolean>", (1, True), False, False),
    ("struct<none:array<string>, `a.b`:string>", (None, "spam"), True, True),
    (
        "struct<a:struct<b:map<string,map<string,string>>>>",
        (({"k": {"j": "spam"}, "n": None},),),
        True,
        False,
    ),
]


def values(spark, data_type, *items):
    return create_local_df(spark, list(enumerate(items)), f"id int, value {data_type}")


@pytest.mark.parametrize(("data_type", "value", "deep", "flat"), TYPED_CASES)
def test_screens_arbitrarily_nested_types(spark, data_type, value, deep, flat):
    df = flag(
        flag(values(spark, data_type, value), "value", WORDS),
        "value",
        WORDS,
        deep=False,
        name="flat",
    )
    assert rows(df, "blocked", "flat") == [(deep, flat)]


def test_variants_are_screened_like_their_underlying_values(spark):
    expected = {
        '"spam"': (True, True),
        '{"a": "spam"}': (True, True),
        '[2, "spam"]': (True, True),
        '{"a\\"": [{"b": "x\\"\\nspam"}]}': (True, False),
        '{"spam": 1, "b": [true, null]}': (False, False),
        None: (False, False),
    }
    df = values(spark, "string", *expected).withColumn("value", F.parse_json("value"))
    flagged_df = flag(flag(df, "value", WORDS), "value", WORDS, deep=False, name="flat")
    assert [row[1:] for row in rows(flagged_df, "id", "blocked", "flat")] == list(
        expected.values()
    )


def test_keep_blocked_and_keep_clean_are_complementary(spark):
    df = values(spark, "string", "spam", "ok", None, "")
    assert rows(keep_blocked(df, "value", WORDS)) == [(0, "spam")]
    assert rows(keep_clean(df, "value", WORDS)) == [(1, "ok"), (2, None), (3, "")]


def test_columns_are_screened_independently_and_nulls_do_not_suppress_matches(spark):
    df = create_local_df(
        spark,
        [(0, "sp", "am"), (1, None, "spam"), (2, None, None)],
        "id int, a string, b string",
    )
    assert rows(keep_blocked(df, ["a", "b"], WORDS), "id") == [(1,)]


def test_case_sensitive_matching(spark):
    matcher = Matcher(["Spam", "Scam"], case_sensitive=True)
    assert rows(
        keep_blocked(values(spark, "string", "spam", "Spam"), "value", matcher), "id"
    ) == [(1,)]


def test_custom_predicate_applies_only_to_non_null_strings(spark):
    df = values(spark, "array<string>", ["long"], ["x", None], None)
    flagged_df = flag(df, "value", lambda text: text.isNull() | (F.length(text) > 3))
    assert rows(flagged_df, "id", "blocked") == [(0, True), (1, False), (2, False)]


@pytest.mark.parametrize(
    ("on_unreadable", "blocked"), [("block", True), ("pass", False)]
)
def test_malformed_json_is_blocked_unless_configured_to_pass(
    spark, on_unreadable, blocked
):
    # The last payload is synthetic and deliberately truncated.
    df = values(spark, "string", '["spam"]', '{"spam": 1}', None, '{"a": "spam"')
    assert rows(
        flag_json(df, "value", WORDS, on_unreadable=on_unreadable),
        "id",
        "readable",
        "blocked",
    ) == [
        (0, True, True),
        (1, True, False),
        (2, True, False),
        (3, False, blocked),
    ]


def test_list_matrix_screens_every_record_against_every_list(spark):
    matrix_df = list_matrix(
        values(spark, "string", "spam", None), "value", {"full": ["spam"], "empty": []}
    )
    assert rows(matrix_df, "id", "list_name", "blocked") == [
        (0, "empty", False),
        (0, "full", True),
        (1, "empty", False),
        (1, "full", False),
    ]
