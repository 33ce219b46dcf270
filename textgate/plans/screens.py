"""Queries that screen text, maps, nested records and JSON, and report match details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.analysis import hits
from textgate.functions.arrays import is_non_empty
from textgate.functions.matching import Matcher
from textgate.operators import screen
from textgate.operators.gate import Behaviour, gate, with_blocked_arguments
from textgate.operators.request_log import select_distinct_requests
from textgate.plans.inputs import (
    CHAT_WORDS,
    INSULTS,
    LARGE_LIST,
    LICENCE_NOTICES,
    listed_words,
    read_request_log,
)
from textgate.sources.tables import read_table
from textgate.sources.word_lists import load_lists

OVERSIZED = 200


def screen_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing an insult or licence notice, using case-insensitive and case-sensitive matching."""
    documents = read_table(spark, data_dir, "documents")
    words = INSULTS + LICENCE_NOTICES
    return documents.select(
        "doc_id",
        screen.is_blocked(documents, "text", words).alias("blocked"),
        screen.is_blocked(documents, "text", Matcher(words, case_sensitive=True)).alias(
            "blocked_exact_case"
        ),
    )


def screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with no insults in their URL or raw HTML."""
    return screen.keep_clean(
        read_table(spark, data_dir, "pages"), ["url", "html"], INSULTS
    ).select("page_id", "url")


def screen_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag forms blocked by the main list and count each form's matching arguments."""
    forms = read_table(spark, data_dir, "form_requests")
    screened = with_blocked_arguments(
        forms, listed_words(spark, data_dir), behaviour=Behaviour.LOWER_FLAT
    )
    hit_count = F.size("blocked_arguments").cast("bigint")
    return screened.select(
        "form_id", (hit_count > 0).alias("blocked"), hit_count.alias("hit_fields")
    )


def screen_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag typed chat requests blocked by the main list, using both recursive and top-level scans."""
    chats = read_table(spark, data_dir, "chat_requests")
    matcher = Matcher(listed_words(spark, data_dir))
    return chats.select(
        "chat_id",
        screen.is_blocked(chats, "args", matcher).alias("blocked_deep"),
        screen.is_blocked(chats, "args", matcher, deep=False).alias("blocked_flat"),
    )


def screen_custom_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag typed chat requests containing an oversized string, using both recursive and top-level scans."""

    def is_oversized(text: Column) -> Column:
        return F.length(text) > OVERSIZED

    chats = read_table(spark, data_dir, "chat_requests")
    return chats.select(
        "chat_id",
        screen.is_blocked(chats, "args", is_oversized).alias("matched_deep"),
        screen.is_blocked(chats, "args", is_oversized, deep=False).alias(
            "matched_flat"
        ),
    )


def screen_exact_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case-sensitive, top-level verdict and blocking argument for each typed chat request."""
    chats = read_table(spark, data_dir, "chat_requests")
    screened = gate(
        chats, listed_words(spark, data_dir), behaviour=Behaviour.EXACT_FLAT
    )
    return screened.select("chat_id", "continue_processing", "blocked_key")


def screen_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each request's JSON payload against the main list. Unparseable payloads are flagged and blocked."""
    flagged = screen.flag_json(
        read_request_log(spark, data_dir), "args", listed_words(spark, data_dir)
    )
    return select_distinct_requests(flagged, "readable", "blocked")


def screen_json_fail_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that do not match the large list. Unparseable payloads are flagged but allowed."""
    words = listed_words(spark, data_dir, LARGE_LIST)
    flagged = screen.flag_json(
        read_request_log(spark, data_dir), "args", words, on_unreadable="pass"
    )
    return select_distinct_requests(flagged.filter("not blocked"), "readable")


def screen_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked documents by source and language using a registered SQL function."""
    Matcher(INSULTS).register(spark, "has_insult")
    return spark.sql(
        """
        SELECT source, lang, documents, blocked, blocked / documents AS block_rate
        FROM (
            SELECT source, lang, count(*) AS documents, count_if(has_insult(text)) AS blocked
            FROM {texts}
            GROUP BY source, lang
        )
        """,
        texts=read_table(spark, data_dir, "documents"),
    )


def screen_sql_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every form, chat and logged request in SQL, using both recursive and top-level scans."""
    Matcher(listed_words(spark, data_dir)).register(spark, "is_listed")
    return spark.sql(
        """
        SELECT 'form' AS source, form_id AS record_id, is_listed(args) AS blocked_deep,
               is_listed_flat(args) AS blocked_flat
        FROM {forms}
        UNION ALL
        SELECT 'chat', chat_id, is_listed(args), is_listed_flat(args) FROM {chats}
        UNION ALL
        SELECT DISTINCT 'log', request_id, is_listed_json(args), is_listed_json_flat(args) FROM {log}
        """,
        forms=read_table(spark, data_dir, "form_requests"),
        chats=read_table(spark, data_dir, "chat_requests"),
        log=read_request_log(spark, data_dir),
    )


def screen_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of matching turns and the first matching turn for each conversation."""
    return hits.compute_conversation_verdicts(
        read_table(spark, data_dir, "conversations"), CHAT_WORDS
    )


def list_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for every combination of form and word list."""
    word_lists = load_lists(read_table(spark, data_dir, "word_lists"))
    verdicts = screen.list_matrix(
        read_table(spark, data_dir, "form_requests"), "args", word_lists
    )
    return verdicts.select("form_id", "list_name", "blocked")


def first_blocked_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blocked chat request's first matching top-level argument and number of matching arguments."""
    screened = with_blocked_arguments(
        read_table(spark, data_dir, "chat_requests"), listed_words(spark, data_dir)
    )
    blocked_args = F.col("blocked_arguments")
    return screened.filter(is_non_empty(blocked_args)).select(
        "chat_id",
        blocked_args[0].alias("field"),
        F.size(blocked_args).alias("hit_fields"),
    )


def first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matched word and its start position for each blocked form argument."""
    forms = read_table(spark, data_dir, "form_requests")
    arguments = forms.select("form_id", F.explode("args").alias("arg_name", "text"))
    return hits.find_first_hits(
        arguments, "text", Matcher(listed_words(spark, data_dir))
    ).drop("text")


def hit_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of an insult in the documents, with a snippet of the surrounding text."""
    matches = hits.occurrences(
        read_table(spark, data_dir, "documents"), "text", Matcher(INSULTS)
    )
    return matches.select("doc_id", "word", "position", "snippet")


def hit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON pointer and matched words for every payload string that matches the main list."""
    return hits.locate_hits(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def embedded_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential false positives: longer tokens that contain a main-list word as a substring."""
    return hits.find_embedded_words(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def blind_spot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted requests with a main-list word in a key, split across two strings or broken up by separators."""
    return hits.find_blind_spots(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def respelt_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy matches of main-list words that the gate does not block."""
    return hits.find_fuzzy_matches(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )
