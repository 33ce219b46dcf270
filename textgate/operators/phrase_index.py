"""A persistent, incrementally updated phrase index for the anchor join in ``operators.phrase_join``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.anchors import (
    ANCHOR_SCHEMA,
    FILTER_ENTRY_SCHEMA,
    broadcast_anchor_filters,
    build_anchor_filter_entries,
    extract_phrase_anchors,
    build_phrase_filter_entries,
    merge_filter_entries,
)
from textgate.operators.phrase_join import build_anchor_probes, cut_spans
from textgate.storage import folders
from textgate.storage.keyed_table import KeyedTable
from textgate.storage.scratch import stored


class PhraseIndex:
    """Stores lowercased phrases with their earliest ``added_at``, their anchors, and the filters for both.

    Each batch writes only its own rows, and the three tables compact their small versions as they accumulate. A
    search broadcasts only size-bounded filters. It reads only the anchor and phrase buckets that the input text maps
    to, and filters out almost all non-matching rows before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, *, compact_after: int = 16):
        def open_table(name: str, schema: str, *keys: str, **merge_funcs) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{folder}/{name}",
                schema,
                keys,
                compact_after,
                combine=merge_funcs,
                bucket_by=keys[0],
            )

        self._phrases = open_table(
            "phrases", "phrase string, added_at timestamp", "phrase", added_at=F.min
        )
        self._anchors = open_table(
            "anchors", ANCHOR_SCHEMA, "_anchor", "_offset", "_length"
        )
        self._marks = open_table(
            "filters",
            FILTER_ENTRY_SCHEMA,
            "width",
            "word",
            bits=F.bit_or,
            longest=F.max,
        )
        self._retired = open_table(
            "retired", "phrase string, is_retired boolean", "phrase"
        )
        self._filters = None
        # One-time migration: the legacy layout has filter entries for anchors only, so rebuild the filters.
        if folders.exists(spark, f"{folder}/marks"):
            self._mark(
                self._phrases.read_unmerged(),
                self._anchors.read_unmerged(),
                "earlier-layout",
            )

    def add(self, phrases: DataFrame, batch_id: str) -> None:
        """Upsert ``(phrase, added_at)`` rows unless ``batch_id`` was already applied. Safe to retry if interrupted."""
        if self._marks.has_applied(batch_id):
            return
        grouped_by_phrase = phrases.filter(F.col("phrase") != "").groupBy(
            F.lower("phrase").alias("phrase")
        )
        self._phrases.upsert(
            grouped_by_phrase.agg(F.min("added_at").alias("added_at")), batch_id
        )
        self._anchors.upsert(
            extract_phrase_anchors(self._phrases.read_upsert(batch_id)), batch_id
        )
        self._mark(
            self._phrases.read_upsert(batch_id),
            self._anchors.read_upsert(batch_id),
            batch_id,
        )

    def _mark(self, phrases: DataFrame, anchors: DataFrame, label: str) -> None:
        self._marks.upsert(
            merge_filter_entries(
                build_anchor_filter_entries(anchors).unionByName(
                    build_phrase_filter_entries(phrases)
                )
            ),
            label,
        )
        self._filters = None

    def retire(self, phrases: DataFrame, batch_id: str) -> None:
        """Exclude each ``phrase`` from subsequent searches, even if it is added again in any letter case.

        Retirements are stored in a separate table, so one job can retire phrases while another adds them.
        """
        self._retired.upsert(
            _with_retired_flag(phrases, is_retired=True), f"retire-{batch_id}"
        )

    def reinstate(self, phrases: DataFrame, batch_id: str) -> None:
        """Restore each retired ``phrase`` for subsequent searches. Phrases that were never added are not inserted."""
        self._retired.upsert(
            _with_retired_flag(phrases, is_retired=False), f"reinstate-{batch_id}"
        )

    def phrases(self) -> DataFrame:
        """Return each distinct non-retired ``phrase`` with its earliest ``added_at``."""
        return self._phrases.read().join(self.retired(), "phrase", "left_anti")

    def retired(self, near: DataFrame | None = None) -> DataFrame:
        """Return each distinct retired ``phrase``. If ``near`` is given, prune the read to roughly those phrases."""
        return self._retired.read(near).filter("is_retired").select("phrase")

    def hits(
        self, records: DataFrame, keys: Sequence[str], strings: Column
    ) -> DataFrame:
        """Return ``(*keys, phrase, added_at)`` for each phrase contained in a record's ``strings``, ignoring case."""
        self._filters = self._filters or broadcast_anchor_filters(
            self._marks.read_unmerged()
        )
        probes = stored(
            build_anchor_probes(records, keys, strings, self._filters), "probes"
        )
        spans = stored(
            cut_spans(
                probes, self._anchors.read_unmerged(near=probes.select("_anchor"))
            ),
            "spans",
        )
        candidates = spans.select(F.col("_cut").alias("phrase"))
        active_phrases = self._phrases.read_unmerged(candidates).join(
            self.retired(candidates), "phrase", "left_anti"
        )
        grouped_matches = spans.join(
            active_phrases.withColumn("_cut", F.col("phrase").cast("binary")), "_cut"
        ).groupBy("_key", "phrase")
        return grouped_matches.agg(F.min("added_at").alias("added_at")).select(
            "_key.*", "phrase", "added_at"
        )


def _with_retired_flag(phrases: DataFrame, *, is_retired: bool) -> DataFrame:
    patterns = phrases.filter(F.col("phrase") != "").select(
        F.lower("phrase").alias("phrase")
    )
    return patterns.distinct().withColumn("is_retired", F.lit(is_retired))
