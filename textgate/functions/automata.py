"""Distribute pattern lists of any size to executors as Aho-Corasick automata (Aho and Corasick, CACM 1975).

A list of up to ``BROADCAST_LIMIT`` bytes is compiled once and broadcast. A larger one is stored as a sharded dictionary
(see ``functions.dictionary``), and each task looks up and compiles only the candidate patterns for its current batch.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from textgate.functions.dictionary import store_dictionary
from textgate.sources.tables import collect_within_limit

# Maximum pattern bytes per broadcast or automaton. An automaton uses about 35 bytes of memory per pattern byte.
BROADCAST_LIMIT = 4_000_000

# Distinct patterns and their labels, as an in-memory mapping or a DataFrame of (phrase, labels).
Entries = Mapping[str, Sequence] | DataFrame

# Maps a batch of texts to non-empty automata that together contain each pattern in the batch exactly once. The value
# stored for a pattern is (length, labels).
Automata = Callable[[list[str]], Iterable[ahocorasick.Automaton]]


def collect_if_small(entries: Entries) -> Entries:
    """Check the size of ``entries`` first, then return a mapping if small enough to broadcast, or else a DataFrame."""
    if not isinstance(entries, DataFrame):
        if sum(len(pattern.encode()) for pattern in entries) <= BROADCAST_LIMIT:
            return entries
        table = pa.table({"phrase": list(entries), "labels": list(entries.values())})
        return SparkSession.active().createDataFrame(table)
    rows = collect_phrases_within_limit(
        entries.select("phrase", "labels"), BROADCAST_LIMIT
    )
    return entries if rows is None else dict(rows)


def collect_phrases_within_limit(df: DataFrame, max_bytes: int) -> list[Row] | None:
    """Collect ``df`` if its ``phrase`` column totals at most ``max_bytes``; otherwise return None."""
    return collect_within_limit(
        df, max_bytes, size=F.octet_length("phrase"), usual_rows=1 << 15
    )


def build_automata(entries: Entries) -> Automata:
    """Build an automata provider from the output of ``collect_if_small``. The result can be sent to executors."""
    if isinstance(entries, DataFrame):
        dictionary = store_dictionary(entries)
        return lambda texts: _compile_automata(dictionary.entries_in(texts))
    broadcast_automata = SparkSession.active().sparkContext.broadcast(
        list(_compile_automata(entries.items()))
    )
    return lambda texts: broadcast_automata.value


def _compile_automata(
    entries: Iterable[tuple[str, Sequence]],
) -> Iterator[ahocorasick.Automaton]:
    entries = iter(entries)
    while True:
        automaton, size = ahocorasick.Automaton(), 0
        for pattern, labels in entries:
            automaton.add_word(pattern, (len(pattern), labels))
            if (size := size + len(pattern)) > BROADCAST_LIMIT:
                break
        if not size:
            return
        automaton.make_automaton()
        yield automaton
