import json
from pathlib import Path

import pytest

from tests.support import evaluate_expression, request, rows, run_sql, table
from textgate import Matcher
from textgate.jobs.gates import run_redaction
from textgate.plans.gates import redact_requests
from textgate.plans.gates_sql import GATE_REQUESTS
from textgate.plans.inputs import listed_words
from textgate.storage.outputs import get_current_path


def reference_mask(value, words, masked_positions):
    """Mask the matches in a parsed JSON value, appending each masked character's index to ``masked_positions``."""
    if isinstance(value, dict):
        return {
            key: reference_mask(item, words, masked_positions)
            for key, item in value.items()
        }
    if isinstance(value, list):
        return [reference_mask(item, words, masked_positions) for item in value]
    if not isinstance(value, str):
        return value
    lowered = value.lower()
    source_positions = [i for i, char in enumerate(value) for _ in char.lower()]
    matched = set()
    for word in (word for word in words if word in lowered):
        for start in (
            start for start in range(len(lowered)) if lowered.startswith(word, start)
        ):
            matched.update(source_positions[start : start + len(word)])
    masked_positions += matched
    return "".join("*" if i in matched else char for i, char in enumerate(value))


@pytest.mark.parametrize("data", ["supplied_data", "awkward_data", "empty_data"])
def test_redacted_payloads_match_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    words = [word.lower() for word in listed_words(spark, data_dir)]
    records = run_sql(
        f"SELECT request_id, args, readable FROM ({GATE_REQUESTS}) ORDER BY 1", data_dir
    ).to_pylist()
    for record, result in zip(
        records, rows(redact_requests(spark, data_dir)), strict=True
    ):
        (request_id, args, readable), masked_positions = record.values(), []
        expected = (
            reference_mask(json.loads(args or "null"), words, masked_positions)
            if readable
            else None
        )
        if masked_positions:
            assert (*result[:2], json.loads(result[2]), result[3]) == (
                request_id,
                "redacted",
                expected,
                len(masked_positions),
            )
        else:
            assert result == (
                (request_id, "clean", args, 0)
                if readable
                else (request_id, "unreadable", None, 0)
            )


def test_unmasked_characters_are_preserved_verbatim(spark):
    expected = {
        '{ "spam" :\n["a SP\\u0041M\\n\\u00e9\\/" , 1.50e0]}': (
            '{ "spam" :\n["a ****\\n\\u00e9\\/" , 1.50e0]}',
            4,
        ),
        '"spamble \\ud83e\\uDDFF🧿 \\ud83e \\\\spam"': (
            '"******* ** \\ud83e \\\\****"',
            13,
        ),
        '["İİXİy", "q\\"t"]': ('["İİ**y", "***"]', 5),
        '["sp", "am", "****"]': ('["sp", "am", "****"]', 0),
        None: (None, 0),
    }
    matcher = Matcher(["spam", "amble", "🧿", "xi", 'q"t'])
    results = evaluate_expression(
        spark, [*expected, '["spam"'], "string", matcher.masked_json
    )
    assert [result and tuple(result.values()) for result in results] == [
        *expected.values(),
        None,
    ]


def test_each_request_is_forwarded_or_quarantined_unchanged(spark, tmp_path):
    requests_df = table(
        spark,
        "prompt_requests",
        [request(1, "a spam")] * 2 + [request(2, args='"spam'), request(3)],
    )
    assert rows(
        run_redaction(requests_df, ["spam"], str(tmp_path), mask='"'),
        "request_id",
        "output",
        "args",
    ) == [
        (1, "passed", json.dumps({"text": 'a """"'})),
        (2, "quarantine", '"spam'),
        (3, "passed", '{"text": "fine"}'),
    ]
    assert len(list(Path(get_current_path(spark, str(tmp_path))).glob("output=*"))) == 2
