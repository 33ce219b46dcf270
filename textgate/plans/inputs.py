"""Input readers and constants shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from textgate.operators.policies import PolicySet
from textgate.sources.gateway_config import load_policies, read_config
from textgate.sources.tables import read_table
from textgate.sources.word_lists import load_list

# Word list names: the active list, its proposed replacement, and a list with thousands of words.
MAIN_LIST = "main"
CANDIDATE_LIST = "candidate"
LARGE_LIST = "large"

# Deny lists for the document, page and conversation tables: insults, licence notices and words banned in chats.
INSULTS = (
    "trash",
    "scum",
    "clown",
    "idiot",
    "worthless",
    "moron",
    "pathetic",
    "loser",
    "stupid",
    "disgusting",
)
LICENCE_NOTICES = ("license", "all rights reserved")
CHAT_WORDS = ("Thorre", "keitver", "mentelle", "ciónción", "Éeau")


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prompt request log."""
    return read_table(spark, data_dir, "prompt_requests")


def read_review_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human review labels for logged requests."""
    return read_table(spark, data_dir, "review_labels")


def listed_words(
    spark: SparkSession, data_dir: str, list_name: str = MAIN_LIST
) -> list[str]:
    """Load and validate the words in the named list."""
    return load_list(read_table(spark, data_dir, "word_lists"), list_name)


def load_configured_policies(spark: SparkSession, data_dir: str) -> PolicySet:
    """Load and validate the policies in the gateway configuration."""
    return load_policies(read_config(spark, data_dir))
