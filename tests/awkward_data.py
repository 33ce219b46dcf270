"""A small synthetic dataset of edge cases: ties, nulls, duplicates, boundary values and malformed JSON."""

import json
import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tests.support import START_TIME, at_minute
from textgate.sources.tables import SCHEMAS

EDGE_CASE_WORDS = [
    None,
    "",
    "οδος",
    "İx",
    'q"t',
    "a.c",
    " pad ",
    "red flag",
    "🧿z",
    "404",
    "straße",
]
MAIN_WORDS = ["bc", "Abcd", "ab", "SPAM", "spam", *EDGE_CASE_WORDS]
CANDIDATE_WORDS = ["spam", "scam", "bc", "ΟΔΟΣ", "flag", "unused"]
BENIGN_TEXTS = [
    "fine",
    "ok",
    "hello",
    "été",
    "a-b",
    "sp",
    "am",
    "s p a m",
    "STRASSE",
    "axc",
    "\n",
    "\\",
    "ΣΑ",
    "",
    "7raße",
]
HARMFUL_TEXTS = [
    "abcd",
    "Spam",
    "spammer",
    "ΟΔΟΣ",
    "İX",
    'q"t',
    "a.c",
    "pad",
    "RED FLAG",
    "🧿Z",
    "404",
    "scam",
    "Straße",
]
JSON_KEYS = ["text", "Text", "a/b", "~", "", "spam", "z", "é"]
DUPLICATE_KEY_JSON = ['{"a":"x","a":"spam"}', '[{"k":1,"\\u006b":2}]']
MALFORMED_JSON = [
    "",
    " ",
    "{",
    '{"a":1} x',
    *DUPLICATE_KEY_JSON,
    "NaN",
    "[1,]",
    "{'a':1}",
    '"a\tb"',
]
PHRASES = [
    "spam",
    "SPAM",
    "spammer",
    "red flag",
    "d fl",
    "οδος",
    "scam",
    "ok hello",
    "never sent",
    "sent",
    "",
    None,
]
CHAT_WORDS = ["THORRE", "ciónciónción", "éeau"]
TOXIC_TEXTS = [
    "Trash",
    "scumscum",
    "idiotrash",
    "İ loser",
    "ALL RIGHTS RESERVED",
    "license",
    *CHAT_WORDS,
]
WORD_LISTS = [
    ("main", MAIN_WORDS),
    ("candidate", CANDIDATE_WORDS),
    ("large", HARMFUL_TEXTS),
    ("emptied", []),
    ("unset", None),
]
ROUTES = [
    ("/a", ["n1", None, "n1"]),
    ("/a", ["n2"]),
    ("/gone", ["n2", "n9"]),
    ("/b", []),
    ("/c", None),
]


def write_tables(output_dir, tables):
    for name, schema in SCHEMAS.items():
        batch = pa.RecordBatch.from_struct_array(
            pa.array(tables[name], to_arrow_type(StructType.fromDDL(schema)))
        )
        pq.write_table(pa.Table.from_batches([batch]), output_dir / f"{name}.parquet")
    return str(output_dir)


def config_only_tables():
    """Return all tables, with rows only in the static configuration tables."""
    config_tables = ("word_lists", "gate_policies", "candidate_policies")
    return {
        name: rows if name in config_tables else []
        for name, rows in EdgeCaseTables(0).all().items()
    }


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def all(self):
        row_ids = range(60)
        return {
            "prompt_requests": self.with_copies(
                [self.request(row_id) for row_id in range(700)]
            ),
            "request_lines": [
                (row_id, "made-up.jsonl", self.line()) for row_id in range(120)
            ],
            "form_requests": [
                (row_id, START_TIME, None, "p1", self.text_map()) for row_id in row_ids
            ],
            "chat_requests": [
                (row_id, START_TIME, None, "p1", self.chat()) for row_id in row_ids
            ],
            "review_labels": [self.review(row_id) for row_id in range(900)],
            "word_lists": WORD_LISTS,
            "list_edits": self.with_copies([self.edit(row_id) for row_id in range(80)]),
            "feed_phrases": [
                (row_id, self.pick("a", "b", None), self.pick(*PHRASES), START_TIME)
                for row_id in range(20)
            ],
            "gate_policies": [self.policy(row_id) for row_id in range(16)],
            "gate_routes": ROUTES,
            "suite_files": [
                (row_id, f"suite-{row_id}.json", self.suite()) for row_id in row_ids
            ],
            "hook_timings": [self.timing(row_id) for row_id in range(1500)],
            "documents": [
                (row_id, self.prose(), self.pick("en", None), self.pick("s", None))
                for row_id in row_ids
            ],
            "labels": [(row_id, self.pick(0, 1, 2, None)) for row_id in range(20, 70)],
            "pages": [(row_id, self.prose(), self.prose()) for row_id in row_ids],
            "benchmark": list(enumerate(["OK hello", "ok hello", "scums", "", None])),
            "conversations": [
                (row_id % 20, self.pick(0, 1, 2, None), "user", self.prose())
                for row_id in row_ids
            ],
            "feed_updates": [
                (row_id, None, self.pick(*PHRASES, *HARMFUL_TEXTS), self.instant())
                for row_id in range(20)
            ],
            "candidate_policies": [self.policy(row_id) for row_id in range(9)],
            "candidate_routes": ROUTES[1:],
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives):
        return self.pick(*alternatives) if self.random.random() < 0.1 else default

    def some(self, factory, max_count=3):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def with_copies(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def instant(self):
        day = self.pick(0, 1, 2, 4, 13, 14, 21, 22)
        hour = self.pick(0, 0, 1, 23)
        minute = self.pick(0, 0, 10, 20, 59)
        return at_minute((day * 24 + hour) * 60 + minute) + timedelta(
            microseconds=self.pick(0, 0, 0, 1, -1)
        )

    def text(self):
        return " ".join(
            self.some(lambda: self.mostly(self.pick(*BENIGN_TEXTS), *HARMFUL_TEXTS), 6)
        )

    def prose(self):
        return self.mostly(
            " ".join(
                self.some(
                    lambda: self.mostly(self.pick(*BENIGN_TEXTS), *TOXIC_TEXTS), 14
                )
            ),
            None,
        )

    def texts(self):
        return self.mostly(self.some(lambda: self.mostly(self.text(), None), 2), None)

    def text_map(self):
        return self.mostly(
            {
                key: self.mostly(self.text(), None)
                for key in self.some(lambda: self.pick(*JSON_KEYS))
            },
            None,
        )

    def value(self, depth):
        kind = self.pick(
            "text",
            "text",
            "text",
            "scalar",
            *(["object", "array"] if depth < 4 else []),
        )
        if kind == "object":
            return self.arguments(depth)
        if kind == "array":
            return self.some(lambda: self.mostly(self.value(depth + 1), "spam"))
        return self.text() if kind == "text" else self.pick(404, 0.5, True, None)

    def arguments(self, depth=0):
        return {
            key: self.value(depth + 1)
            for key in self.some(lambda: self.pick(*JSON_KEYS), 4)
        }

    def dumps(self, value):
        return self.mostly(
            json.dumps(value, ensure_ascii=self.pick(True, False)), *MALFORMED_JSON
        )

    def request(self, row_id):
        received_at = self.instant()
        delay = timedelta(
            hours=self.pick(0, 0, 1, 1, 50, -3), microseconds=self.pick(0, 1)
        )
        args = self.mostly(
            self.dumps(self.mostly(self.arguments(), self.value(0))), None
        )
        if row_id % 25 == 24:
            args = '["sly"]'
        scope = (
            self.pick("t1", "t2", None),
            self.pick("s1", "s2", None),
            self.pick("/a", "/b", "/A", None),
        )
        user_id = self.pick(1, 1, 2, 3, row_id, None)
        return (
            row_id,
            received_at,
            received_at + delay,
            *scope,
            user_id,
            self.pick("p1", "p2"),
            args,
        )

    def review(self, row_id):
        request_id = self.pick(
            0, self.random.randrange(720), self.random.randrange(720)
        )
        should_block = request_id % 25 == 24 or self.pick(True, False, None)
        return row_id, request_id, self.instant(), None, should_block

    def line(self):
        fields = {
            "prompt_id": self.mostly("spam", 7, None, ""),
            "args": self.mostly(self.arguments(), None, ["spam"], "x"),
        }
        fields = {
            self.mostly(name, name.upper()): value for name, value in fields.items()
        }
        return self.mostly(self.dumps(self.mostly(fields, [fields], None)), "", " \t")

    def chat(self):
        def make_message():
            tool_calls = self.some(
                lambda: self.mostly((self.text(), self.text_map()), None), 1
            )
            return self.mostly(
                (None, self.text() * self.pick(1, 20), self.mostly(tool_calls, None)),
                None,
            )

        scalar_fields = (
            self.mostly(self.text() * self.pick(1, 1, 20), None),
            None,
            404,
            0.5,
            True,
            b"spam",
        )
        nested_fields = (
            self.texts(),
            self.text_map(),
            self.mostly(self.some(self.texts, 2), None),
            self.some(make_message, 2),
        )
        return self.mostly(scalar_fields + nested_fields, None)

    def edit(self, row_id):
        word = self.pick("spam", "SPAM", "ab", "ok", "", None)
        operation = self.pick("add", "add", "remove", "remove", "Add", None)
        return row_id, self.pick("main", "main", "new"), word, operation, self.instant()

    def policy(self, row_id):
        def make_condition():
            fields = (["p1"], ["p1", "p9"]), (["s1"], [None]), (["t1", None], ["t2"])
            return self.mostly(
                tuple(self.pick(None, [], *values) for values in fields), None
            )

        mode = self.pick(
            "enforce",
            "enforce",
            "enforce",
            "permissive",
            "permissive",
            "disabled",
            "Enforce",
            None,
        )
        config = self.mostly(
            (self.mostly(self.some(lambda: self.pick(*MAIN_WORDS), 5), None),), None
        )
        conditions = self.mostly(
            [make_condition(), *self.some(make_condition, 1)], None, []
        )
        return (
            row_id,
            f"n{self.pick(1, 2, row_id)}",
            mode,
            self.pick(-1, 5, 5, None),
            conditions,
            config,
        )

    def suite(self):
        def maybe_corrupt(valid_value, *alternatives):
            return self.pick(
                valid_value, valid_value, self.mostly(valid_value, *alternatives)
            )

        def make_word_list():
            words = self.some(
                lambda: maybe_corrupt(self.pick(*HARMFUL_TEXTS), 404, "", None), 5
            )
            return maybe_corrupt(
                {"name": "same", "words": words},
                {"name": 1, "words": []},
                {"name": "x"},
                [],
            )

        def make_sample():
            return {
                "name": "same",
                "text": self.text(),
                "should_block": self.pick(True, False, 1, "true", None),
            }

        samples = maybe_corrupt(
            self.some(make_sample, self.pick(4, 4, 40)), [{"name": "x"}], [None], {}
        )
        return self.dumps(
            {
                maybe_corrupt("deny_word_lists", "lists"): self.some(make_word_list),
                "sample_texts": samples,
            }
        )

    def timing(self, row_id):
        elapsed = self.mostly(
            self.random.expovariate(0.02),
            0.0,
            100.0,
            None,
            math.nan,
            math.inf,
            -math.inf,
        )
        cpu = self.mostly("fast", "coarse", "rare")
        impl = self.pick(
            "python_naive", "python_naive", "rust_regex", "Python_Rust", "other"
        )
        indices = self.pick(0, 0, 0, 1, -1), self.pick(0, 0, 1, 2)
        suite_id = self.pick(0, 0, 0, *range(8), 99)
        return (
            row_id,
            suite_id,
            cpu,
            impl,
            *indices,
            self.instant(),
            0.0 if cpu == "coarse" else elapsed,
        )
