import json

import pytest

from tests.support import assert_tables_equal, get_final_plan, rows, run_sql
from tests.test_json_text import MALFORMED_JSON
from tests.test_screen import TYPED_CASES, WORDS
from textgate import Matcher
from textgate.plans.screens_sql import SCREEN_SQL_PAYLOADS
from textgate.sources.tables import create_local_df, read_table
from textgate.sources.word_lists import load_list

parametrize_strategy = pytest.mark.parametrize("strategy", ["native", "automaton"])


def verdicts(spark, values, data_type, predicate, argument="value"):
    df = create_local_df(
        spark, list(enumerate(values)), f"id int, value {data_type}"
    ).repartition(1)
    statement = f"SELECT id, {predicate}({argument}) AS deep, {predicate}_flat({argument}) AS flat FROM {{df}}"
    return [row[1:] for row in rows(spark.sql(statement, df=df))]


@parametrize_strategy
def test_screens_arbitrarily_nested_types_from_sql(spark, strategy):
    for data_type, value, deep, flat in TYPED_CASES:
        Matcher(WORDS, strategy=strategy).register(
            spark, "listed", payload_type=data_type
        )
        assert verdicts(spark, [None, value], data_type, "listed") == [
            (False, False),
            (deep, flat),
        ], data_type


@parametrize_strategy
def test_screens_json_strings_and_variants_from_sql(spark, strategy):
    Matcher(WORDS, strategy=strategy).register(spark, "listed", payload_type="variant")
    # Maps each payload to whether the (deep, flat JSON, flat variant) predicates block it.
    cases = {
        '"spam"': (True, False, True),
        '{"a" : "\\u0053pam"}': (True, True, True),
        '[2, "spam"]': (True, False, True),
        '{"a\\"": [{"b": "x\\"\\nspam"}]}': (True, False, False),
        '{"spam"\n: 1, "b": [true, null]}': (False, False, False),
        None: (False, False, False),
    }
    assert verdicts(spark, cases, "string", "listed_json") == [
        case[:2] for case in cases.values()
    ]
    assert verdicts(spark, cases, "string", "listed", "parse_json(value)") == [
        case[::2] for case in cases.values()
    ]
    malformed = [*MALFORMED_JSON, "1]", "1}", "1 , 2", '1 , "w": 2} x']
    assert verdicts(spark, malformed, "string", "listed_json") == [(True, True)] * len(
        malformed
    )


@parametrize_strategy
def test_words_cannot_inject_sql(spark, strategy):
    words = ["it's", "\\", "${env:HOME}", "{df}", "') OR true --", "Été"]
    Matcher(words, case_sensitive=True, strategy=strategy).register(spark, "listed")
    payloads = [json.dumps({"a": text}) for text in [*words, "été", "its"]]
    assert (
        verdicts(spark, payloads, "string", "listed_json")
        == [(True, True)] * len(words) + [(False, False)] * 2
    )


@pytest.mark.parametrize(
    ("source", "name"), [("form", "form"), ("chat", "chat"), ("log", "prompt")]
)
def test_native_predicates_screen_whole_payloads_without_python_udf(
    spark, awkward_data, source, name
):
    df = read_table(spark, awkward_data, f"{name}_requests")
    suffix = "_json" if source == "log" else ""
    matcher = Matcher(
        load_list(read_table(spark, awkward_data, "word_lists"), "main"),
        strategy="native",
    )
    matcher.register(spark, "listed", payload_type=dict(df.dtypes)["args"])
    flag_exprs = f"listed{suffix}(args) AS blocked_deep, listed{suffix}_flat(args) AS blocked_flat"
    screened_df = spark.sql(
        f"SELECT DISTINCT {df.columns[0]} AS record_id, {flag_exprs} FROM {{df}}", df=df
    )
    assert "Python" not in get_final_plan(screened_df)
    expected = run_sql(
        f"SELECT * EXCLUDE source FROM ({SCREEN_SQL_PAYLOADS}) WHERE source = '{source}'",
        awkward_data,
    )
    assert_tables_equal(screened_df.toArrow(), expected)
