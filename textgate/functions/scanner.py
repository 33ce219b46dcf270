"""Multi-pattern search over Arrow batches, the only screening step with no built-in Spark equivalent.

Most text has no matches, so each batch first goes through a *prefilter*: a few regular expressions that Arrow runs as
DFAs without copying or lowercasing the data. Only the candidate strings it selects are converted to Python objects and
verified with Aho-Corasick automata.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textgate.functions.automata import Automata


class Scanner:
    """Searches Arrow arrays for any number of labelled patterns."""

    def __init__(
        self,
        automata: Automata,
        normalize: Callable[[str], str],
        prefilter: list[str] | None,
    ):
        self._automata = automata
        self._comparable = normalize
        self._sieve = prefilter

    def any_hit(self, rows: pa.ListArray, whole: bool = False) -> pa.Array:
        """For each list of strings, whether one of them holds a pattern, or equals one if ``whole``."""
        has_match = np.zeros(len(rows), dtype=bool)
        has_match[_get_parent_indices(rows)[self.hit_places(rows.flatten(), whole)]] = (
            True
        )
        return pa.array(has_match, mask=rows.is_null().to_numpy(zero_copy_only=False))

    def each_hit(self, rows: pa.ListArray, whole: bool) -> pa.Array:
        """Apply ``any_hit`` to each inner list, for rows that contain nested lists of strings."""
        return _group_by_row(
            self.any_hit(rows.flatten(), whole), _get_parent_indices(rows), rows
        )

    def strings_hit(self, rows: pa.ListArray) -> pa.Array:
        """For each list of strings, those that hold a pattern."""
        texts = rows.flatten()
        indices = self.hit_places(texts)
        return _group_by_row(
            texts.take(indices), _get_parent_indices(rows)[indices], rows
        )

    def labels(
        self, rows: pa.ListArray, label_type: pa.DataType, whole: bool
    ) -> pa.Array:
        """For each list of strings, the sorted labels of the patterns that a string holds, or equals if ``whole``."""
        row_indices = _get_parent_indices(rows).tolist()
        labels_by_row = defaultdict(set)
        for automaton, index, text in self._trials(rows.flatten()):
            for _, (length, labels) in automaton.iter(text):
                if not whole or length == len(text):
                    labels_by_row[row_indices[index]].update(labels)
        results = [
            () if is_valid else None
            for is_valid in rows.is_valid().to_numpy(zero_copy_only=False)
        ]
        for row, labels in labels_by_row.items():
            results[row] = sorted(labels)
        return pa.array(results, pa.list_(label_type))

    def occurrences(self, texts: pa.Array, context: int) -> pa.Array:
        """For each text, return every match's 1-based start, label and snippet with ``context`` characters per side."""
        results = [[] for _ in range(len(texts))]
        for automaton, index, text in self._trials(texts):
            results[index] += [
                (
                    end_index - length + 2,
                    label,
                    text[
                        max(end_index - length + 1 - context, 0) : end_index
                        + 1
                        + context
                    ],
                )
                for end_index, (length, labels) in automaton.iter(text)
                for label in labels
            ]
        fields = {"position": pa.int32(), "word": pa.string(), "snippet": pa.string()}
        return pa.array(results, pa.list_(pa.struct(fields)))

    def earliest(self, texts: pa.Array) -> pa.Array:
        """Return each text's earliest match, or null. Each pattern must have one label, whose ``rank`` breaks ties."""
        first_matches = [None] * len(texts)
        for automaton, index, text in self._trials(texts):
            for end_index, (length, (label,)) in automaton.iter(text):
                match = end_index - length + 2, label["rank"], label["word"]
                first_matches[index] = min(first_matches[index] or match, match)
        return pa.array(
            first_matches,
            pa.struct(
                {"position": pa.int32(), "rank": pa.int32(), "word": pa.string()}
            ),
        )

    def covered(self, texts: pa.Array) -> dict[int, bytearray]:
        """Map the index of each matching text to flags marking the matched characters of its normalized form."""
        match_flags = {}
        for automaton, index, text in self._trials(texts):
            for end_index, (length, _) in automaton.iter(text):
                if index not in match_flags:
                    match_flags[index] = bytearray(len(text))
                match_flags[index][end_index + 1 - length : end_index + 1] = (
                    b"\1" * length
                )
        return match_flags

    def hit_places(self, texts: pa.Array, whole: bool = False) -> np.ndarray:
        """Return the indices of the texts that contain a pattern, or equal one if ``whole``."""
        indices = [
            index
            for automaton, index, text in self._trials(texts)
            if (automaton.exists(text) if whole else any(automaton.iter(text)))
        ]
        return np.unique(np.array(indices, dtype=np.int64))

    def _trials(
        self, texts: pa.Array
    ) -> Iterator[tuple[ahocorasick.Automaton, int, str]]:
        """Yield ``(automaton, index, normalized text)`` for each automaton and each text the prefilter selects."""
        matches = [
            pc.match_substring_regex(texts, expression)
            for expression in self._sieve or ()
        ]
        indices = pc.indices_nonzero(
            reduce(pc.or_, matches) if matches else texts.is_valid()
        )
        raw = texts.take(indices).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        candidates = [self._comparable(text.decode("utf-8", "replace")) for text in raw]
        for automaton in self._automata(candidates):
            yield from zip(repeat(automaton), indices.to_numpy().tolist(), candidates)


def match_per_row_words_batch(
    word_rows: pa.Array, text_rows: pa.Array, normalize: Callable[[str], str]
) -> pa.Array:
    """For each row, return whether each of its texts contains any word from that row's word list."""
    results = []
    for words, texts in zip(
        word_rows.to_numpy(zero_copy_only=False),
        text_rows.to_numpy(zero_copy_only=False),
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in words:
            automaton.add_word(normalize(word))
        automaton.make_automaton()
        results.append(
            [len(words) > 0 and any(automaton.iter(normalize(text))) for text in texts]
        )
    return pa.array(results, pa.list_(pa.bool_()))


def _get_parent_indices(rows: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of ``rows.flatten()``."""
    return np.repeat(np.arange(len(rows)), rows.value_lengths().fill_null(0).to_numpy())


def _group_by_row(
    items: pa.Array, row_indices: np.ndarray, rows: pa.ListArray
) -> pa.ListArray:
    """Group ``items`` into one list per row using ``row_indices``, which must be sorted. Null rows stay null."""
    offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items, mask=rows.is_null())
