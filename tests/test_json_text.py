import json
import random
from itertools import compress

import pyarrow as pa
import pytest

from tests.support import evaluate_expression, request, rows, settings, table
from textgate import Matcher, flag_json, gate
from textgate.functions.json_grammar import JsonParseError, parse_json_iteratively
from textgate.functions.json_shapes import JsonStringExtractor
from textgate.functions.json_text import (
    json_located_strings,
    json_strings,
    json_strings_and_keys,
    extract_from_json_batch,
    make_string_extractor,
    strings_of,
    unreadable_cause,
)

# Synthetic payloads that are deliberately malformed.
MALFORMED_JSON = [
    "",
    " ",
    "{bad",
    '{"a": "cut',
    '{"a": "ok"} "spam"',
    '{"a": 1}{"b": 2}',
    '{"a": 1, "a": 1}',
    '[{"deep": {"k": 1, "\\u006b": 2}}]',
    "{'a': 1}",
    "[1,]",
    "[NaN]",
    "-Infinity",
    "01",
    '"raw\ttab"',
    '"\\x41"',
    "﻿{}",
    "\x0c{}",
]


def test_malformed_json_and_duplicate_keys_return_null(spark):
    assert evaluate_expression(spark, MALFORMED_JSON, "string", json_strings) == [
        None
    ] * len(MALFORMED_JSON)


def test_invalid_utf8_returns_null(spark):
    payloads = [b'"\xff"', b'"ok"']
    assert evaluate_expression(
        spark, payloads, "binary", lambda raw: json_strings(raw.cast("string"))
    ) == [None, ["ok"]]


def test_extracts_decoded_string_values_in_document_order(spark):
    expected = {
        None: [],
        "null": [],
        ' \r\n"bare"\t': ["bare"],
        '{"z": "1", "a": [{"k": "2"}, 3, true, ""], "m": "4"}': ["1", "2", "", "4"],
        '["\\u0073p\\"am", "\\ud83e\\uddff"]': ['sp"am', "🧿"],
        '{"inner": "{\\"k\\": 1}"}': ['{"k": 1}'],
        '["half \\ud800 a pair"]': ["half � a pair"],
        f'[{"9" * 5000}, 1e999, "x"]': ["x"],
        "[" * 2000 + '"deep"' + "]" * 2000: ["deep"],
    }
    assert evaluate_expression(spark, list(expected), "string", json_strings) == list(
        expected.values()
    )


def test_deeply_nested_json_follows_same_rules(spark):
    def nest(inner_json):
        return '[{"k":' * 50_000 + inner_json + "}]" * 50_000

    expected = {
        nest('"fine"'): (True, "accepted", False),
        nest('"SPAM"'): (True, "rejected", True),
        f'{{"text": "spam", "pad": {nest("0")}}}': (True, "rejected", True),
        nest('"spam"')[:-1]: (False, "rejected", False),
        nest('{"a": "spam", "a": 1}'): (False, "rejected", False),
        nest("[1,]"): (False, "rejected", False),
        "[" * 1_000_000: (False, "rejected", False),
    }
    requests_df = table(
        spark,
        "prompt_requests",
        [request(i, args=args) for i, args in enumerate(expected)],
    )
    result_df = flag_json(
        gate(requests_df, ["spam", "scam"]),
        "args",
        ["spam", "scam"],
        on_unreadable="pass",
    )
    assert [
        row[1:]
        for row in rows(result_df, "request_id", "readable", "verdict", "blocked")
    ] == list(expected.values())
    ((node,),) = evaluate_expression(
        spark, [nest('"x"')], "string", json_located_strings
    )
    assert node == {"pointer": "/0/k" * 50_000, "depth": 100_000, "text": "x"}


def get_parse_error_cause(text):
    try:
        parse_json_iteratively(text)
    except JsonParseError as error:
        return error.args[0]


def test_both_parsers_accept_same_inputs(spark):
    tokens = [
        *'[]{}:,"\\ \t-+.e01',
        '"a"',
        '"a":',
        '{"a":1',
        "\\u00e9",
        "true",
        "null",
        "\x0c",
        "\n",
    ]
    rng = random.Random(1)
    texts = MALFORMED_JSON + [
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(30_000)
    ]
    is_valid = [
        strings is not None
        for strings in evaluate_expression(spark, texts, "string", json_strings)
    ]
    assert [get_parse_error_cause(text) is None for text in texts] == is_valid
    assert all(
        parse_json_iteratively(text) == json.loads(text)
        for text in compress(texts, is_valid)
    )


def test_every_document_prefix_is_reported_as_truncated():
    document = '{"a": [true, false, null, -0.5e+10, 2E3, "x\\n\\u00e9"], "a": {"b": {}, "c": []}}'
    assert {
        get_parse_error_cause(document[:end]) for end in range(1, len(document))
    } == {"cut_off"}
    assert get_parse_error_cause(document) == "repeated_key"


def test_distinguishes_invalid_json_from_truncated_json(spark):
    invalid_payloads = [
        "",
        " ",
        "NaN",
        "{'a'",
        "[1,]",
        "[01",
        "[1. ",
        "[tru ",
        "{tru",
        "1 2",
        '["\\x',
        '[1 "',
    ]
    invalid_payloads.append('{"a":1,"a":2} x')
    payloads = [*invalid_payloads, '"open', "-", "{}", None]
    causes = ["not_json"] * len(invalid_payloads) + ["cut_off", "cut_off", None, None]
    assert evaluate_expression(spark, payloads, "string", unreadable_cause) == causes


def test_extracts_keys_at_any_depth(spark):
    (result,) = evaluate_expression(
        spark, ['{"a": [{"b": {"c": 1}}], "d": "x"}'], "string", json_strings_and_keys
    )
    assert (result["strings"], sorted(result["keys"])) == (["x"], ["a", "b", "c", "d"])


def test_json_pointers_escape_keys(spark):
    nested, top_level = evaluate_expression(
        spark,
        ['{"a/b": [1, {"~": "x"}], "": "y"}', '"z"'],
        "string",
        json_located_strings,
    )
    assert sorted(tuple(node.values()) for node in nested) == [
        ("/", 1, "y"),
        ("/a~1b/1/~0", 3, "x"),
    ]
    assert top_level == [{"pointer": "", "depth": 0, "text": "z"}]


def test_results_are_independent_of_arrow_config(spark):
    payloads = [
        json.dumps(["ok", "spam"][: i % 3]) if i % 5 else "{" for i in range(200)
    ]
    expected = [(["spam"] if i % 3 == 2 else []) if i % 5 else None for i in range(200)]
    matcher = Matcher(["spam", "scam"])
    arrow_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.execution.arrow.useLargeVarTypes": "true",
    }
    with settings(spark, arrow_conf):
        assert (
            evaluate_expression(
                spark,
                payloads,
                "string",
                lambda args: matcher.words_in(json_strings(args)),
            )
            == expected
        )
        assert (
            evaluate_expression(
                spark,
                payloads,
                "string",
                lambda args: matcher.strings_hit(json_strings(args)),
            )
            == expected
        )


@pytest.mark.parametrize("batch_rows", [3, 5000])
def test_raw_buffer_extraction_matches_per_payload_parsing(batch_rows):
    # Generate random payloads, then deliberately corrupt about two thirds of them.
    rng = random.Random(2)
    string_tokens = [
        rb"\\",
        rb"\"",
        rb"\n",
        rb"\/",
        rb"\u0000",
        rb"\u00e9",
        rb"\ud83e\uddff",
        "é".encode(),
        b"a",
        b":",
        b" ",
    ]
    bad_tokens = [
        rb"\ud800",
        rb"\udc00",
        rb"\u12",
        b"\xff",
        b"\xc3",
        *(bytes([byte]) for byte in b'\\"\t\n\0 :,{]'),
    ]

    def generate_json(depth):
        kind = rng.choice("sssnoa" if depth else "s")
        whitespace = rng.choice([b"", b"", b"", b" ", b"\n"])
        if kind in "sn":
            return (
                b"-1.5"
                if kind == "n"
                else b'"%b"' % b"".join(rng.choices(string_tokens, k=rng.randint(0, 4)))
            )
        items = [generate_json(depth - 1) for _ in range(rng.randint(0, 3))]
        members = (generate_json(0) + whitespace + b":" + item for item in items)
        return (
            b"[%b]" % b",".join(items)
            if kind == "a"
            else b"{%b}" % (b"," + whitespace).join(members)
        )

    def maybe_corrupt(raw):
        pos = rng.randint(0, len(raw))
        return rng.choice(
            [
                raw,
                raw[:pos] + rng.choice(bad_tokens) + raw[pos:],
                raw[:pos] + raw[pos + 1 :],
            ]
        )

    payloads = pa.array(
        [None, *(maybe_corrupt(generate_json(3)) for _ in range(10_000))], pa.binary()
    ).view(pa.string())
    extractor = make_string_extractor()
    offsets = range(0, len(payloads), batch_rows)
    actual = [
        row
        for offset in offsets
        for row in extractor.strings(payloads.slice(offset, batch_rows)).to_pylist()
    ]
    assert (
        actual
        == extract_from_json_batch(
            payloads, strings_of, pa.list_(pa.string())
        ).to_pylist()
    )
    assert 3000 < actual.count(None) < 7000


def test_well_formed_payloads_with_cached_shape_skip_parsing():
    parse_calls = []
    extractor = JsonStringExtractor(
        lambda raw: parse_calls.append(raw) or json.loads(raw), strings_of
    )
    expected = [[f'é "{i}"', "x" * i] for i in range(500)]
    for _ in range(2):
        assert (
            extractor.strings(
                pa.array([json.dumps({"a": strings}) for strings in expected])
            ).to_pylist()
            == expected
        )
    assert parse_calls == [b'{"a": ["", ""]} ']
