"""Store accepted and quarantined requests in separate partitions, and move them based on review decisions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.matching import Words
from textgate.functions.timeslots import DAY, SECOND, day_start, slot_number
from textgate.operators.bloom import BloomFilter
from textgate.operators.hot_groups import with_previous
from textgate.operators.request_log import is_rejected, deduplicate_requests
from textgate.sources.tables import SCHEMAS
from textgate.storage import outputs
from textgate.storage.scratch import stored

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_STAY = ["request_id", "since"]
_MOVE = "review_id bigint, request_id bigint, reviewed_at timestamp, change string"
_SETTLED = "reviews-to-"


class Quarantine:
    """An append-only request store. Each operation writes one labelled version, so it is atomic and idempotent.

    A version has up to four partitions. ``part=accepted`` and ``part=quarantined`` hold full request records,
    ``part=left`` holds tombstones for superseded rows, and ``part=moves`` is the change log. Moving a request
    therefore never rewrites other requests.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def admit(self, requests: DataFrame, words: Words, increment: str) -> None:
        """Screen the named increment and store its requests by verdict. Increments must not share any requests."""
        label = f"requests-{increment}"
        if not outputs.has_version(self._spark, self._folder, label):
            routing_columns = {
                "since": F.lit(label),
                "part": _target_partition(is_rejected(words)),
            }
            chunks = (
                chunk.withColumns(routing_columns)
                for chunk in deduplicate_requests(requests)
            )
            outputs.publish(chunks, self._folder, partition_by=["part"], label=label)

    def settle(self, reviews: DataFrame, last_day: date) -> None:
        """Apply the reviews from the day after ``settled_day`` up to and including the UTC day ``last_day``.

        Each request's reviews are applied in order of time, then id. A review with ``should_block`` set quarantines the
        request, and any other review accepts it. Reviews of unknown requests and no-op reviews are ignored.
        """
        last_settled_day = self.settled_day()
        if last_settled_day and last_day <= last_settled_day:
            return
        pending = reviews.filter(F.col("reviewed_at") < day_start(last_day + DAY))
        pending = (
            pending.filter(F.col("reviewed_at") >= day_start(last_settled_day + DAY))
            if last_settled_day
            else pending
        )
        transitions = stored(_get_review_transitions(pending), "turns")
        label = f"{_SETTLED}{last_day}"
        disputed = stored(
            self._current(_get_disputed_requests(self._stays(), transitions)),
            "contested",
        )

        with outputs.new_version(self._spark, self._folder, label) as path:
            moves = _write_partition(
                _build_moves(transitions, disputed.select(*_STAY, "part")),
                path,
                "moves",
            )
            # With only two states, a request changes partition if and only if it moves an odd number of times.
            tombstones = _write_partition(
                moves.groupBy(*_STAY).count().filter("count % 2 = 1").select(*_STAY),
                path,
                "left",
            )
            moved = disputed.join(tombstones, _STAY, "left_semi")
            moved = moved.withColumns(
                {
                    "since": F.lit(label),
                    "part": _target_partition(F.col("part") == ACCEPTED),
                }
            )
            moved.write.options(**outputs.UNMARKED).parquet(path, "append", ["part"])

    def settled_day(self) -> date | None:
        """Return the last day whose reviews have been applied."""
        labels = (
            version.label
            for version in outputs.iter_complete_versions(self._spark, self._folder)
        )
        days = (
            label.removeprefix(_SETTLED)
            for label in labels
            if label.startswith(_SETTLED)
        )
        return next(map(date.fromisoformat, days), None)

    def requests(self) -> DataFrame:
        """Return each request's current record, with its ``part`` and the label of the version that wrote it (``since``)."""
        return self._current(self._stays())

    def moves(self) -> DataFrame:
        """Return the change log: one row per review that moved a request, marked ``released`` or ``quarantined``."""
        return self._read("moves", _MOVE).drop("part")

    def _current(self, records: DataFrame) -> DataFrame:
        tombstones = self._read("left", "request_id bigint, since string")
        return records.join(tombstones.select(*_STAY), _STAY, "left_anti")

    def _stays(self) -> DataFrame:
        schema = f"{SCHEMAS['prompt_requests']}, since string"
        return self._read(ACCEPTED, schema).unionByName(self._read(QUARANTINED, schema))

    def _read(self, part: str, schema: str) -> DataFrame:
        return outputs.read_partition(self._spark, self._folder, schema, part=part)


def _target_partition(is_blocked: Column) -> Column:
    return F.when(is_blocked, QUARANTINED).otherwise(ACCEPTED)


def _write_partition(df: DataFrame, version_path: str, part: str) -> DataFrame:
    """Write one partition of an uncommitted version, and return the rows read back from it."""
    folder = f"{version_path}/part={part}"
    df.write.options(**outputs.UNMARKED).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_review_transitions(reviews: DataFrame) -> DataFrame:
    """Return each request's first review, plus later ones whose target (``wanted``) differs from the last (``before``)."""
    decisions = reviews.select(
        "review_id",
        "request_id",
        "reviewed_at",
        _target_partition(F.col("should_block")).alias("wanted"),
    )
    order_cols = ["reviewed_at", "review_id"]
    time_slot = slot_number("reviewed_at", SECOND)
    decisions = with_previous(
        decisions, "request_id", order_cols, "wanted", slot=time_slot, name="before"
    )
    return decisions.filter("wanted IS DISTINCT FROM before")


def _get_disputed_requests(requests: DataFrame, transitions: DataFrame) -> DataFrame:
    """Keep only requests that a review assigns to the other partition, plus a few Bloom filter false positives."""
    source_partitions = transitions.select(
        "request_id", _target_partition(F.col("wanted") == ACCEPTED).alias("part")
    )
    return BloomFilter(
        source_partitions, F.xxhash64(F.col("request_id").cast("bigint"), "part")
    ).sift(requests)


def _build_moves(transitions: DataFrame, places: DataFrame) -> DataFrame:
    change = (
        F.when(F.col("wanted") == ACCEPTED, "released")
        .otherwise(QUARANTINED)
        .alias("change")
    )
    moves = transitions.join(places, "request_id").filter(
        F.col("wanted") != F.coalesce("before", "part")
    )
    return moves.select("review_id", *_STAY, "reviewed_at", change)
