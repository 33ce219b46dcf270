"""Maintain the current word table from a stream of edits that may be late or duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.analysis.list_history import get_edit_states, get_initial_states
from textgate.storage.keyed_table import KeyedTable
from textgate.streaming.runtime import start_upsert_stream


def start_list_edits(
    word_lists: DataFrame,
    edits: DataFrame,
    folder: str,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of edits into the word table, which the first run seeds from ``word_lists``.

    A removed word is kept as a tombstone with the edit that removed it, so an older ``add`` cannot restore it.
    """
    table = _word_table(edits.sparkSession, folder)
    table.upsert(get_initial_states(word_lists), "start")
    return start_upsert_stream(
        get_edit_states(edits), folder, table, merge=_get_latest_edits, every=every
    )


def _get_latest_edits(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the latest edit for each word in the batch, unless the table already has a newer one."""
    states_df = stored.withColumn("is_new", F.lit(False)).unionByName(
        batch.withColumn("is_new", F.lit(True))
    )
    latest = F.max(F.struct("edited_at", "edit_id", "in_force", "is_new")).alias(
        "latest"
    )
    return (
        states_df.groupBy("list_name", "word")
        .agg(latest)
        .select("list_name", "word", "latest.*")
        .filter("is_new")
    )


def read_current_words(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active words with their latest ``edit_id``, which is null for words that were never edited."""
    return (
        _word_table(spark, folder)
        .read()
        .filter("in_force")
        .select("list_name", "word", "edit_id")
    )


def _word_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "list_name string, word string, edited_at timestamp, edit_id bigint, in_force boolean"
    return KeyedTable(spark, f"{folder}/words", schema, keys=["list_name", "word"])
