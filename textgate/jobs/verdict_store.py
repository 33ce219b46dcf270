"""A verdict table that is loaded in scheduled increments and revised when the word list changes."""

import json
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.errors import ConfigurationError
from textgate.functions.matching import Matcher, Words
from textgate.functions.timeslots import DAY, day_start, utc_day
from textgate.operators.gate import REJECTED, verdict_name
from textgate.operators.request_log import is_rejected, select_distinct_requests
from textgate.sources.tables import create_local_df
from textgate.storage.keyed_table import KeyedTable


class VerdictStore:
    """Manage three tables in one directory: ``verdicts``, their ``daily_totals`` and the ``changes`` log.

    Each operation upserts into the tables under a single label, writing the totals last. A label on the totals table
    marks the operation as complete, so reruns are idempotent. An interrupted operation resumes at the first table
    that is missing the label.
    """

    def __init__(self, spark: SparkSession, folder: str):
        # request_id is already unique; day is part of the key only so that filters on it are pushed down to the scan.
        self.verdicts = KeyedTable(
            spark,
            f"{folder}/verdicts",
            "day date, request_id bigint, tenant_id string, late boolean, verdict string",
            keys=["day", "request_id"],
        )
        self.daily_totals = KeyedTable(
            spark,
            f"{folder}/daily_totals",
            "day date, requests bigint, rejected bigint, late bigint",
            keys=["day"],
        )
        self.changes = KeyedTable(
            spark,
            f"{folder}/changes",
            """revision string, day date, request_id bigint, tenant_id string, late boolean,
               old_verdict string, new_verdict string, change string""",
            keys=["revision", "request_id"],
        )
        self._lists = KeyedTable(
            spark,
            f"{folder}/revisions",
            "revision string, list_sha256 string",
            keys=["revision"],
        )
        self._spark = spark

    def load(self, requests: DataFrame, words: Words, increment: str) -> None:
        """Screen the requests in the named increment, upsert their verdicts and recompute the affected daily totals."""
        label = f"load-{increment}"
        if self.daily_totals.has_applied(label):
            return
        day = utc_day("received_at")
        is_late = (utc_day("logged_at") > day).alias("late")
        verdict = verdict_name(is_rejected(words)).alias("verdict")
        self.verdicts.upsert(
            select_distinct_requests(
                requests, day.alias("day"), "tenant_id", is_late, verdict
            ),
            label,
        )
        self._recount(label)

    def load_days(
        self, request_log: DataFrame, words: Words, first_day: date, last_day: date
    ) -> None:
        """Call ``load`` on the requests logged from ``first_day`` to ``last_day`` (UTC, inclusive)."""
        start = day_start(first_day)
        end = day_start(last_day + DAY)
        increment = request_log.filter(
            (F.col("logged_at") >= start) & (F.col("logged_at") < end)
        )
        self.load(increment, words, f"{first_day}_{last_day}")

    def revise(self, request_log: DataFrame, words: Words, revision: str) -> DataFrame:
        """Rescreen the stored requests found in ``request_log`` with a new word list, and return the revision's changes.

        Only changed verdicts are written. Each ``change`` is ``released`` or ``quarantined``. Raises
        ``ConfigurationError`` if the revision name was already used with a different word list.
        """
        label = f"revision-{revision}"
        words = words if isinstance(words, DataFrame) else list(words)
        self._bind(revision, words, label)
        new_verdicts = select_distinct_requests(
            request_log, verdict_name(is_rejected(words)).alias("new_verdict")
        )
        compared = (
            self.verdicts.read()
            .withColumnRenamed("verdict", "old_verdict")
            .join(new_verdicts, "request_id")
        )
        change = F.when(F.col("new_verdict") == REJECTED, "quarantined").otherwise(
            "released"
        )
        changed = compared.filter("old_verdict != new_verdict")
        self.changes.upsert(
            changed.withColumns({"revision": F.lit(revision), "change": change}), label
        )

        # Update verdicts from the change log, so the old values are recorded before any is overwritten.
        logged_changes = self.changes.read_upsert(label)
        self.verdicts.upsert(
            logged_changes.withColumnRenamed("new_verdict", "verdict"), label
        )
        self._recount(label)
        return logged_changes

    def _bind(self, revision: str, words: Words, label: str) -> None:
        if isinstance(words, DataFrame):
            content = (
                Matcher(words)
                .pattern_table(self._spark)
                .agg(F.bit_xor(F.xxhash64("word")))
                .first()
            )
        else:
            content = sorted(Matcher(words).patterns)
        digest = sha256(json.dumps(content).encode()).hexdigest()
        self._lists.upsert(
            create_local_df(
                self._spark, [(revision, digest)], "revision string, list_sha256 string"
            ),
            label,
        )
        if self._lists.read_upsert(label).first().list_sha256 != digest:
            raise ConfigurationError(
                f"the revision {revision!r} was run with other words; choose a new name"
            )

    def _recount(self, label: str) -> None:
        """Recompute the totals for the days affected by an upsert. Unlike incrementing them, this cannot double-count."""
        days = [
            row.day
            for row in self.verdicts.read_upsert(label)
            .select("day")
            .distinct()
            .collect()
        ]
        affected_verdicts = self.verdicts.read().filter(F.col("day").isin(days))
        totals = affected_verdicts.groupBy("day").agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("verdict") == REJECTED).alias("rejected"),
            F.count_if("late").alias("late"),
        )
        self.daily_totals.upsert(totals, label)
