"""Reconstruct word list history from the initial state and the edit log. Words are lowercased before comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.matching import Matcher
from textgate.functions.timeslots import SECOND, slot_number
from textgate.operators.gate import verdict_name
from textgate.operators.hot_groups import with_running_sum
from textgate.operators.request_log import select_distinct_requests, request_strings
from textgate.sources.word_lists import is_usable, extract_list_patterns
from textgate.storage.scratch import materialize


def get_initial_states(word_lists: DataFrame) -> DataFrame:
    """Return the initially active words in the ``get_edit_states`` schema, with null ``edited_at`` and ``edit_id``."""
    return extract_list_patterns(word_lists).withColumns(
        {
            "edited_at": F.lit(None).cast("timestamp"),
            "edit_id": F.lit(None).cast("bigint"),
            "in_force": F.lit(True),
        }
    )


def get_edit_states(edits: DataFrame) -> DataFrame:
    """Return the word's state after each valid edit as ``(list_name, word, edited_at, edit_id, in_force)``."""
    valid_edits = edits.filter(
        F.col("edit_kind").isin("add", "remove") & is_usable("word")
    )
    is_active = (F.col("edit_kind") == "add").alias("in_force")
    return valid_edits.select(
        "list_name", F.lower("word").alias("word"), "edited_at", "edit_id", is_active
    )


def build_validity_periods(word_lists: DataFrame, edits: DataFrame) -> DataFrame:
    """Build one ``[valid_from, valid_to)`` row for each continuous period in which a word was active (SCD Type 2).

    A null ``valid_from`` means active from the start, and a null ``valid_to`` means still active. When edits to a word
    share a timestamp, the highest ``edit_id`` takes precedence. No-op edits are ignored.
    """
    states = get_initial_states(word_lists).unionByName(get_edit_states(edits))
    latest_state = F.max(F.struct("edit_id", "in_force"))["in_force"]
    entry_key = F.struct("list_name", "word").alias("entry")
    deduplicated_states = materialize(
        states.groupBy(entry_key, "edited_at").agg(latest_state.alias("in_force"))
    )

    # Between consecutive removals, the validity period starts at the first addition, if there is one.
    removal_flag = (~F.col("in_force")).cast("int")
    periods = (
        _add_running_total(deduplicated_states, "edited_at", removal_flag, "removals")
        .groupBy("entry", (F.col("removals") - removal_flag).alias("earlier_removals"))
        .agg(
            F.min(F.when(F.col("in_force"), F.struct("edited_at"))).alias("opening"),
            F.max(F.when(~F.col("in_force"), F.col("edited_at"))).alias("valid_to"),
        )
        .filter(F.col("opening").isNotNull())
        .withColumn("valid_from", F.col("opening.edited_at"))
    )
    numbered_periods = _add_running_total(
        materialize(periods), "valid_from", F.lit(1), "period_no"
    )
    return numbered_periods.select(
        "entry.*", F.col("period_no").cast("int"), "valid_from", "valid_to"
    )


def _add_running_total(
    df: DataFrame, timestamp_col: str, count: Column, name: str
) -> DataFrame:
    """Add a running total of ``count`` per entry, ordered by ``timestamp_col`` with nulls first."""
    time_bucket = F.coalesce(slot_number(timestamp_col, SECOND), F.lit(-(2**63)))
    return with_running_sum(
        df.withColumn("_count", count),
        "entry",
        timestamp_col,
        "_count",
        slot=time_bucket,
        name=name,
    )


def compute_verdicts_as_of(
    requests: DataFrame, periods: DataFrame, list_name: str
) -> DataFrame:
    """Compute point-in-time verdicts, using the given list as of each request's ``received_at``.

    The log is screened once against every word that was ever active, and hits are then filtered by validity period.
    """
    history = materialize(
        periods.filter(F.col("list_name") == list_name).select(
            "word", "valid_from", "valid_to"
        )
    )
    matched_words = Matcher(history.select(F.col("word").alias("phrase"))).words_in(
        request_strings()
    )
    screened = materialize(
        select_distinct_requests(requests, "received_at", matched_words.alias("words"))
    )

    received_at = F.col("received_at")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    hits = screened.select(
        "request_id", received_at, F.explode("words").alias("word")
    ).join(history, "word")
    active_hits = hits.filter(
        (valid_from.isNull() | (valid_from <= received_at))
        & (valid_to.isNull() | (received_at < valid_to))
    )
    rejection_flags = screened.select("request_id", F.isnull("words").alias("rejects"))
    rejection_flags = rejection_flags.unionByName(
        active_hits.select("request_id", F.lit(True).alias("rejects"))
    )
    return rejection_flags.groupBy("request_id").agg(
        verdict_name(F.bool_or("rejects")).alias("verdict")
    )
