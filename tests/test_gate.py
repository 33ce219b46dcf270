import json
import logging

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import textgate
from tests.support import assert_tables_equal, get_final_plan, request, rows, table
from textgate import (
    Behaviour,
    Policy,
    PolicySet,
    WordListError,
    gate,
    with_blocked_arguments,
)
from textgate.functions.automata import BROADCAST_LIMIT
from textgate.jobs.gates import run_flat_gate, run_gate
from textgate.operators.gate import gate_lines
from textgate.sources.tables import create_local_df, read_table
from textgate.sources.word_lists import load_list
from textgate.storage.outputs import get_current_path, read_output

WORDS = ["spam", "Scam"]

VIOLATION = {
    "reason": "Prompt not allowed",
    "description": "A deny word was found in the prompt",
    "code": "deny",
    "details": [],
}

# Each case is (argument type, value, whether the [exact flat, lower flat, deep] gate rejects it).
ARGUMENT_CASES = [
    ("string", "my spam", [True, True, True]),
    ("string", "scam", [False, True, True]),
    ("array<string>", ["spam"], [True, False, True]),
    ("array<string>", ["my spam"], [False, False, True]),
    ("array<array<string>>", [["spam"]], [False, False, True]),
    ("map<string,string>", {"spam": "x"}, [True, False, False]),
    ("struct<spam:int>", {"spam": 1}, [True, False, False]),
    ("struct<spam:int>", None, [False, False, False]),
    ("int", 1, [False, False, False]),
]


@pytest.mark.parametrize(("data_type", "value", "rejected"), ARGUMENT_CASES)
def test_typed_and_json_payloads_get_same_verdicts(spark, data_type, value, rejected):
    payload = {"a": value}
    schema = f"as_struct struct<a:{data_type}>, as_map map<string,{data_type}>, as_json string"
    df = create_local_df(spark, [(payload, payload, json.dumps(payload))], schema)
    for column in df.columns:
        verdicts = [
            gate(df, WORDS, behaviour=behaviour, payload=column).first().verdict
            for behaviour in Behaviour
        ]
        assert [verdict == "rejected" for verdict in verdicts] == rejected, column


def test_blocked_arguments_are_listed_in_document_order(spark):
    df = create_local_df(
        spark, [('{"z": "spam", "m": "ok", "A": [["SCAM"]]}',)], "args string"
    )
    assert rows(with_blocked_arguments(df, WORDS), "blocked_arguments") == [
        (["z", "A"],)
    ]


def test_each_request_is_written_unchanged_to_one_verdict_partition(spark, tmp_path):
    raw_json = '{ "text" :\n"\\u0073pam" }'
    requests = [
        request(1),
        request(2, args=raw_json),
        request(2, args=raw_json),
        request(3, args="{"),
        request(4, args=None),
    ]
    run_gate(table(spark, "prompt_requests", requests), WORDS, str(tmp_path))

    accepted_df, rejected_df = (
        spark.read.parquet(f"{get_current_path(spark, str(tmp_path))}/verdict={name}")
        for name in ("accepted", "rejected")
    )
    columns = "request_id", "args", "readable", "continue_processing", "violation"
    assert rows(accepted_df, *columns) == [
        (1, '{"text": "fine"}', True, True, None),
        (4, None, True, True, None),
    ]
    assert rows(rejected_df, *columns) == [
        (2, raw_json, True, False, VIOLATION),
        (3, "{", False, False, VIOLATION),
    ]


def test_word_list_over_broadcast_limit_gives_same_verdicts(spark, caplog):
    filler_words = [f"{i:0100d}" for i in range(BROADCAST_LIMIT // 100 + 1)]
    with caplog.at_level(logging.WARNING, logger="textgate"):
        words = load_list(
            table(spark, "word_lists", [("main", [*WORDS, None, *filler_words])]),
            "main",
        )
    assert "1 null and 0 empty words" in caplog.text

    requests = [
        request(1),
        request(2, "SCAM"),
        request(3, args='["spam"'),
        request(4, args=None),
    ]
    requests_df = table(spark, "prompt_requests", requests)
    result_df = gate(requests_df, words)
    assert isinstance(words, DataFrame) and "Exchange" not in get_final_plan(result_df)
    assert_tables_equal(result_df.toArrow(), gate(requests_df, WORDS).toArrow())


def test_rerun_overwrites_output(spark, tmp_path):
    requests_df = table(spark, "prompt_requests", [request(1, "spam")])
    run_gate(requests_df, WORDS, str(tmp_path))
    run_gate(requests_df, [], str(tmp_path))
    assert rows(read_output(spark, str(tmp_path)), "request_id", "verdict") == [
        (1, "accepted")
    ]


def test_flat_gate_writes_audit_table(spark, tmp_path):
    requests_df = table(
        spark, "prompt_requests", [request(1), request(2, "SPAM"), request(3, args="{")]
    )
    run_flat_gate(requests_df, WORDS, str(tmp_path), case_sensitive=False)
    audit_df = spark.read.parquet(
        f"{get_current_path(spark, str(tmp_path))}/output=audit"
    )
    assert rows(audit_df, "request_id", "blocked_key", "violation") == [
        (2, "text", VIOLATION),
        (3, None, VIOLATION),
    ]


def test_null_and_empty_words_are_logged_and_dropped(spark, caplog):
    word_lists_df = table(
        spark, "word_lists", [("draft", ["a", None, "", "", " "]), ("unset", None)]
    )
    with caplog.at_level(logging.WARNING, logger="textgate"):
        assert load_list(word_lists_df, "draft") == ["a", " "]
    assert "1 null and 2 empty words" in caplog.text
    assert load_list(word_lists_df, "unset") == []


@pytest.mark.parametrize(
    ("name", "fault"), [("absent", "missing"), ("twice", "more than once")]
)
def test_missing_or_duplicate_word_list_raises(spark, name, fault):
    with pytest.raises(WordListError, match=fault):
        load_list(table(spark, "word_lists", [("twice", []), ("twice", [])]), name)


def test_missing_payload_column_raises(spark, tmp_path):
    renamed_df = table(
        spark, "prompt_requests", [request(1, "spam")]
    ).withColumnRenamed("args", "payload")
    renamed_df.write.parquet(f"{tmp_path}/prompt_requests.parquet")
    with pytest.raises(ValueError, match="lacks the columns args"):
        read_table(spark, str(tmp_path), "prompt_requests")


def test_schema_validation_accepts_partition_columns(spark, tmp_path):
    requests_df = table(
        spark,
        "prompt_requests",
        [request(1, tenant_id="a"), request(2, tenant_id="b c%")],
    )
    requests_df.write.partitionBy("tenant_id").parquet(
        f"{tmp_path}/prompt_requests.parquet"
    )
    assert rows(read_table(spark, str(tmp_path), "prompt_requests"), "tenant_id") == [
        ("a",),
        ("b c%",),
    ]


def test_schema_validation_triggers_no_spark_job(spark, tmp_path):
    data_dir = f"{tmp_path}/naïve 100% name"
    tracker = spark.sparkContext.statusTracker()
    table(spark, "prompt_requests", [request(1)]).write.parquet(
        f"{data_dir}/prompt_requests.parquet"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", data_dir)
    requests_df = read_table(spark, data_dir, "prompt_requests")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows(requests_df, "request_id") == [(1,)]
    assert tracker.getJobIdsForGroup(data_dir) == []


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: gate(df, WORDS),
        lambda df: gate(df, WORDS, behaviour="exact_flat"),
        lambda df: gate_lines(df.withColumn("raw_line", F.col("args")), WORDS),
        lambda df: textgate.flag_json(df, "args", WORDS),
        lambda df: textgate.keep_blocked(df, "args", WORDS),
        lambda df: textgate.list_matrix(df, "args", {"only": WORDS}),
        lambda df: textgate.apply_policies(df, PolicySet([Policy(1, "a", WORDS)])),
        lambda df: textgate.apply_policies(
            df, PolicySet([Policy(1, "a", [], behaviour="lower_flat")])
        ),
    ],
)
def test_operators_preserve_input_columns_that_collide_with_internal_names(
    spark, operator
):
    names = "hit found blocked arguments request hits triggered lists_hit hit_if_readable lower_deep".split()
    user_columns = {
        name: F.lit("mine")
        for name in ["blocked_arguments", "lower_deep", *(f"_{name}" for name in names)]
    }
    result_df = operator(
        table(spark, "prompt_requests", [request(1, "spam")]).withColumns(user_columns)
    )
    assert rows(result_df, *user_columns) == [("mine",) * len(user_columns)]
