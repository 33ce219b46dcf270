import json

import pytest

from tests.support import START_TIME, request, review, rows, table
from textgate.cli import EXIT_BAD_CONFIGURATION, EXIT_SUITE_FAILED, main
from textgate.jobs.quarantine import Quarantine
from textgate.jobs.verdict_store import VerdictStore
from textgate.sources.suites import read_suite_files
from textgate.storage.outputs import read_output
from textgate.streaming.feeds import read_feed_gate
from textgate.streaming.gates import read_file_gate, read_gate, read_policy_gate

WORD_LISTS = [
    {"name": "main", "words": ["spam", "scam"]},
    {"name": "next", "words": ["fine"]},
]


def run(command, **options):
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def write_json(path, document):
    path.parent.mkdir(exist_ok=True)
    path.write_text(json.dumps(document, indent=2))
    return path


def suite(text, should_block):
    return {
        "deny_word_lists": WORD_LISTS[:1],
        "sample_texts": [{"name": "s", "text": text, "should_block": should_block}],
    }


@pytest.fixture
def log(spark, tmp_path):
    table(spark, "prompt_requests", [request(1), request(2, "SPAM")]).write.parquet(
        str(tmp_path / "log")
    )
    return tmp_path / "log"


@pytest.fixture
def lists(tmp_path):
    return write_json(tmp_path / "lists.json", {"deny_word_lists": WORD_LISTS})


@pytest.fixture
def config(tmp_path):
    return write_json(
        tmp_path / "gateway.json",
        {"plugins": [{"name": "rules", "config": {"words": ["spam"]}}]},
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    ("behaviour", "verdict"), [("lower_deep", "rejected"), ("exact_flat", "accepted")]
)
def test_gate(spark, log, lists, output, behaviour, verdict):
    assert run("gate", input=log, lists=lists, behaviour=behaviour, output=output) == 0
    assert rows(read_output(spark, output), "request_id", "verdict") == [
        (1, "accepted"),
        (2, verdict),
    ]


def test_missing_word_list_fails_before_reading_requests(spark, lists, output, capsys):
    assert (
        run("gate", input="no/such/log", lists=lists, list="absent", output=output)
        == EXIT_BAD_CONFIGURATION
    )
    assert "'absent' is missing" in capsys.readouterr().err


def test_incomplete_config_reports_missing_key(spark, log, lists, output, capsys):
    assert (
        run("gate-policies", input=log, config=lists, output=output)
        == EXIT_BAD_CONFIGURATION
    )
    assert "'plugins' is missing" in capsys.readouterr().err


def test_log_missing_args_column_fails_validation(
    spark, tmp_path, log, lists, output, capsys
):
    spark.read.parquet(str(log)).withColumnRenamed("args", "payload").drop(
        "user_id"
    ).write.parquet(f"{tmp_path}/other")
    for command in ("gate", "gate-stream"):
        assert (
            run(command, input=tmp_path / "other", lists=lists, output=output)
            == EXIT_BAD_CONFIGURATION
        )
        assert "lacks the columns args\n" in capsys.readouterr().err


def test_gate_files_writes_outcome_for_every_line(spark, tmp_path, lists, output):
    # Synthetic request lines, some of them deliberately corrupted.
    outcomes = [
        (b'{"prompt_id": "spam", "args": {"a": "ok"}, "extra": "spam"}', "accepted"),
        (b'{"prompt_id": "p", "args": {"a": ["Spam"]}}', "rejected"),
        (b'{"prompt_id": "p", "args": {"a": ["Spam"]}}', "rejected"),
        (b"", "blank"),
        (b'{"prompt_id": "p", "args": {', "unreadable"),
        (b'{"prompt_id": "\xff"}', "unreadable"),
        (b'{"prompt_id": 7}', "invalid"),
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.jsonl").write_bytes(
        b"\n".join(line for line, _ in outcomes)
    )
    assert run("gate-files", input=tmp_path / "files", lists=lists, output=output) == 0
    output_df = (
        read_output(spark, output)
        .filter("file_name = 'a.jsonl'")
        .selectExpr("binary(raw_line)", "outcome")
    )
    assert rows(output_df) == sorted(outcomes)


def test_gate_policies(spark, log, config, output):
    assert run("gate-policies", input=log, config=config, output=output) == 0
    assert rows(read_output(spark, output), "request_id", "blocked_by") == [
        (1, None),
        (2, 1),
    ]


def test_gate_stream_and_policy_stream(spark, log, lists, config, output):
    assert (
        run(
            "gate-stream", input=log, lists=lists, horizon=3600, output=f"{output}/list"
        )
        == 0
    )
    assert (
        run(
            "policy-stream",
            input=log,
            config=config,
            files_per_batch=1,
            output=f"{output}/policies",
        )
        == 0
    )
    for output_df in (
        read_gate(spark, f"{output}/list"),
        read_policy_gate(spark, f"{output}/policies"),
    ):
        assert rows(output_df, "request_id", "verdict") == [
            (1, "accepted"),
            (2, "rejected"),
        ]


def test_load_and_revise(spark, log, lists, output):
    assert (
        run(
            "load-days",
            input=log,
            lists=lists,
            first_day="2025-03-01",
            last_day="2025-03-01",
            output=output,
        )
        == 0
    )
    assert (
        run(
            "revise",
            input=log,
            lists=lists,
            list="next",
            revision="second",
            output=output,
        )
        == 0
    )
    verdicts = VerdictStore(spark, output).verdicts.read()
    assert rows(verdicts, "request_id", "verdict") == [(1, "rejected"), (2, "accepted")]


def test_validate_suites_reports_failing_files(spark, tmp_path, output, capsys):
    write_json(tmp_path / "suites" / "so + good.json", suite("spam", True))
    assert run("validate-suites", suites=tmp_path / "suites", output=output) == 0

    # Synthetic suites: one mislabelled, one deliberately truncated and one empty.
    write_json(tmp_path / "suites" / "wrong.json", suite("SPAM", True))
    (tmp_path / "suites" / "cut.json").write_text('{"deny_word_lists": [')
    (tmp_path / "suites" / "empty.json").write_text("")
    assert (
        run("validate-suites", suites=tmp_path / "suites", output=output)
        == EXIT_SUITE_FAILED
    )
    stderr = capsys.readouterr().err
    assert "wrong.json (exact_case): 1 mismatches" in stderr
    assert "cut.json (ignore_case): unreadable" in stderr
    assert "good.json" not in stderr
    assert rows(
        read_output(spark, f"{output}/mismatches"), "behaviour", "actual_blocked"
    ) == [("exact_case", False)]
    assert rows(read_output(spark, f"{output}/quarantine"), "file_text") == [
        ("",),
        ('{"deny_word_lists": [',),
    ]


def test_benchmark_report_accepts_custom_baseline(spark, tmp_path, output, caplog):
    write_json(tmp_path / "suites" / "a.json", suite("spam", True))
    suite_id = read_suite_files(spark, str(tmp_path / "suites")).first().suite_id
    timings = [
        (0, suite_id, "cpu", impl, 0, 0, START_TIME, time)
        for impl, time in [("old", 8.0), ("new", 2.001)]
    ]
    table(spark, "hook_timings", timings).write.parquet(str(tmp_path / "timings"))
    options = {
        "suites": tmp_path / "suites",
        "timings": tmp_path / "timings",
        "baseline": "old",
        "output": output,
    }
    assert run("benchmark-report", **options) == 0
    comparison = read_output(spark, f"{output}/comparison")
    assert rows(comparison, "impl", "word_count", "median_speedup") == [
        ("new", 2, 4.0),
        ("old", 2, 1.0),
    ]
    assert read_output(spark, f"{output}/combinations").count() == 2
    assert "took 10.001 microseconds" in caplog.text


def test_query_runs_built_in_query_by_name(spark, awkward_data, output):
    assert run("query", name="check_word_lists", data=awkward_data, output=output) == 0
    assert read_output(spark, output).count() == 5


def test_gate_inbox(spark, tmp_path, lists, output):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.jsonl").write_text(
        '{"prompt_id": "p", "args": {"a": "SPAM", "b": "scam"}}'
    )
    assert (
        run(
            "gate-inbox",
            input=tmp_path / "files",
            lists=lists,
            behaviour="exact_flat",
            output=output,
        )
        == 0
    )
    assert rows(read_file_gate(spark, output), "outcome", "blocked_key") == [
        ("rejected", "b")
    ]


def test_log_missing_policy_scope_column_fails_validation(
    spark, tmp_path, log, output, capsys
):
    plugin = {
        "name": "rules",
        "conditions": [{"tenant_ids": ["t1"]}],
        "config": {"words": ["spam"]},
    }
    config = write_json(tmp_path / "scoped.json", {"plugins": [plugin]})
    spark.read.parquet(str(log)).withColumnRenamed("tenant_id", "tenant").write.parquet(
        f"{tmp_path}/other"
    )
    for command in ("gate-policies", "policy-stream"):
        assert (
            run(command, input=tmp_path / "other", config=config, output=output)
            == EXIT_BAD_CONFIGURATION
        )
        assert "tenant_id" in capsys.readouterr().err


def test_redact(spark, log, lists, output):
    assert run("redact", input=log, lists=lists, mask="#", output=output) == 0
    assert rows(read_output(spark, output), "args") == [
        ('{"text": "####"}',),
        ('{"text": "fine"}',),
    ]


def test_admit_and_settle(spark, tmp_path, log, lists, output):
    table(spark, "review_labels", [review(1, 2, False)]).write.parquet(
        f"{tmp_path}/reviews"
    )
    assert run("admit", input=log, lists=lists, increment="first", output=output) == 0
    assert (
        run(
            "settle", reviews=tmp_path / "reviews", last_day="2025-03-01", output=output
        )
        == 0
    )
    assert rows(Quarantine(spark, output).moves(), "request_id", "change") == [
        (2, "released")
    ]


def test_vet_feed_and_feed_stream(spark, tmp_path, log, output):
    feeds = {name: f"{tmp_path}/{name}" for name in ("phrases", "deliveries")}
    for path, phrase in zip(feeds.values(), ["scam", "Spam"]):
        table(
            spark, "feed_phrases", [(1, "made-up", phrase, START_TIME)]
        ).write.parquet(path)
    table(spark, "review_labels", []).write.parquet(f"{tmp_path}/reviews")
    assert (
        run(
            "vet-feed",
            input=log,
            reviews=tmp_path / "reviews",
            output=f"{output}/vetted",
            **feeds,
        )
        == 0
    )
    assert rows(read_output(spark, f"{output}/vetted/phrases"), "phrase") == [
        ("Spam",),
        ("scam",),
    ]
    assert run("feed-stream", input=log, output=f"{output}/gate", **feeds) == 0
    assert rows(read_feed_gate(spark, f"{output}/gate"), "request_id", "phrase") == [
        (1, None),
        (2, "spam"),
    ]
    assert (
        run(
            "retire-phrases",
            retired=feeds["deliveries"],
            revision="one",
            output=f"{output}/gate",
        )
        == 0
    )
    assert rows(read_feed_gate(spark, f"{output}/gate"), "request_id", "verdict") == [
        (1, "accepted"),
        (2, "accepted"),
    ]
    assert (
        run(
            "reinstate-phrases",
            retired=feeds["deliveries"],
            revision="one",
            output=f"{output}/gate",
        )
        == 0
    )
    assert rows(read_feed_gate(spark, f"{output}/gate"), "request_id", "phrase") == [
        (1, None),
        (2, "spam"),
    ]
