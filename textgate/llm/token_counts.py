"""Exact token counts for every prefix of a text, stored so that budgets and truncation need no tokenizer later.

A *prefix table* delta-encodes these counts as one signed byte per character: the change in token count when the prefix
is extended by that character. Deltas can be negative, because a whole word often has fewer tokens than its prefixes.
"""

from __future__ import annotations

import json
import math
import os
import pickle
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from textgate.llm.blocks import make_block_udf, to_struct_array
from textgate.llm.byte_pairs import BpeVocabulary
from textgate.llm.frames import unique_column_name
from textgate.llm.sentence_pieces import SentencePieceCounter

# The two supported pre-tokenization patterns: one drops whitespace and the other keeps it.
_SPLIT_PATTERN_NO_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Unicode whitespace, and a word with its leading whitespace. A pre-tokenized piece never spans two such words.
_WHITESPACE_CHARS = "".join(regex.findall(r"\s", "".join(map(chr, range(0x3001)))))
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)

# Long texts are processed in chunks of whole words, so that only the prefix table grows with the text length.
_CHUNK_PATTERN = re.compile(
    f"(?s).{{1,65536}}[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]*"
)

# A character followed by its combining marks and Hangul vowels or finals. NFC never composes across these sequences.
_COMBINING_SEQUENCE_PATTERN = regex.compile(r"(?s).[\p{M}\u1161-\u11ff]*")

# All cased letters have code points below this limit.
_CASED_CODE_POINT_LIMIT = 0x20000

# Limits of the per-worker prefix table cache: the number of entries, and the length of a cached word.
_REMEMBERED = 690_000
_MAX_CACHED_CHARS = 48

_WITHIN_BUDGET_COLUMN = "chars_within_budget"


class PrefixCounter:
    """Computes prefix tables for a byte-level BPE tokenizer from its JSON file, without encoding any text.

    A relative ``path`` is resolved against ``TOKENIZER_DIR``. Counts match the ``tokenizers`` library with no added
    tokens, truncation or padding. A special token's string in the text counts as that token.

    A prefix that ends between a letter and a combining mark that the tokenizer would compose is recounted from the
    preceding word boundary. If that is more than ``max_lookback`` characters away, the prefix is counted with the
    letter already composed. Totals and all other prefixes do not depend on ``max_lookback``.
    """

    def __init__(self, path: str, *, max_lookback: int = 256):
        spec = self._spec(Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes())
        model, self._reach = spec["model"], max_lookback
        self._keeps_spaces = _keeps_spaces(spec)
        steps = [
            step
            for step in _get_pipeline_steps(spec["normalizer"], "normalizers")
            if self._keeps_spaces or step != _COLLAPSE_WHITESPACE_NORMALIZER
        ]
        normalizer_types = [step["type"] for step in steps]
        has_unsupported_options = any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ) or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if (
            model["type"] != "BPE"
            or has_unsupported_options
            or normalizer_types
            not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"])
        ):
            raise ValueError(
                f"{path} is not a plain BPE tokenizer that at most composes and lowercases"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = BpeVocabulary(merges, model["end_of_word_suffix"] or "")
        self._composer = normalizers.NFC() if "NFC" in normalizer_types else None
        self._lower = _build_lowercase_map() if "Lowercase" in normalizer_types else {}
        case_mismatches = {
            char
            for char in _characters(_CASED_CODE_POINT_LIMIT)
            if char.lower() != self._lower.get(ord(char), char)
        }
        self._unlike_python = re.compile(_to_character_class(case_mismatches | {"Σ"}))
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        split_pattern = (
            _SPLIT_PATTERN_WITH_SPACES
            if self._keeps_spaces
            else rf"\s*+(?:{_SPLIT_PATTERN_NO_SPACES})|\s+"
        )
        self._pieces = _compile_with_library_classes(split_pattern, self._members)
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _spec(content: bytes) -> dict:
        """Parse a tokenizer file into the JSON structure used by the ``tokenizers`` library."""
        return json.loads(content)

    @staticmethod
    def _members(char_class: str, characters: str) -> str:
        """Return the ``characters`` that match ``char_class`` according to the ``tokenizers`` library."""
        runs = pre_tokenizers.Split(
            Regex(f"{char_class}+"), "removed", invert=True
        ).pre_tokenize_str(characters)
        return "".join(run for run, _ in runs)

    def table(self, text: str) -> np.ndarray:
        """Return the prefix table of ``text``."""
        parts, start = [], 0
        for special_match in self._specials.finditer(text):
            # An incomplete special token is counted as ordinary text.
            deltas = self._plain_table(text[start : special_match.end() - 1])
            parts += [
                deltas,
                np.array(
                    [1 - int(deltas[special_match.start() - start :].sum())], np.int8
                ),
            ]
            start = special_match.end()
        return np.concatenate([*parts, self._plain_table(text[start:])])

    def _plain_table(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._stretch_table(chunk)
                for chunk in _CHUNK_PATTERN.findall(text) or [""]
            ]
        )

    def _stretch_table(self, text: str) -> np.ndarray:
        if self._composer is None or unicodedata.is_normalized("NFC", text):
            return self._composed_table(text)
        return np.frombuffer(_delta_encode(self._uncomposed_counts(text)), np.int8)

    def _uncomposed_counts(self, text: str) -> Iterator[int]:
        """Yield the token count of each prefix, including the empty one, of a text that is not NFC-normalized."""
        compose = self._composer.normalize_str
        composed = "".join(
            compose(match[0]) for match in _COMBINING_SEQUENCE_PATTERN.finditer(text)
        )
        counts = _counts(self._composed_table(composed))
        word_starts = [word.start() for word in _WORD_PATTERN.finditer(composed)]
        offset = 0
        yield 0
        for match in _COMBINING_SEQUENCE_PATTERN.finditer(text):
            size = len(match[0])
            end = offset + len(compose(match[0]))
            for length in range(1, size):
                start = word_starts[max(bisect_left(word_starts, offset) - 1, 0)]
                if offset + length - start > self._reach:
                    yield counts[offset + math.ceil((end - offset) * length / size)]
                else:
                    yield counts[start] + self._composed_table(
                        composed[start:offset] + compose(match[0][:length])
                    ).sum()
            yield counts[offset := end]

    def _composed_table(self, text: str) -> np.ndarray:
        lowered, get_cached = text, self._known.get
        if self._lower:
            lowered = (
                text.translate(self._lower)
                if self._unlike_python.search(text)
                else text.lower()
            )
        table = np.frombuffer(
            b"".join(
                [
                    get_cached(word) or self._learn(word)
                    for word in _WORD_PATTERN.findall(lowered)
                ]
            ),
            np.int8,
        )
        if len(lowered) == len(text):
            return table
        widths = np.fromiter(
            (len(self._lower.get(ord(character), character)) for character in text),
            np.int64,
        )
        return np.add.reduceat(table, np.cumsum(widths) - widths, dtype=np.int8)

    def _learn(self, word: str) -> bytes:
        """Compute and cache the prefix table of a word with its leading whitespace, or of one of its pieces."""
        pieces = self._pieces.findall(word)
        if len(pieces) == 1:
            deltas = _delta_encode(self._piece_counts(word))
        else:
            deltas = b"".join(
                [self._known.get(piece) or self._learn(piece) for piece in pieces]
            )
        if (
            self._keeps_spaces
            and len(pieces) > 1
            and not pieces[0].strip(_WHITESPACE_CHARS)
        ):
            # Trailing whitespace is a single piece, regardless of how it is split when more text follows.
            num_spaces = len(word) - len(word.lstrip(_WHITESPACE_CHARS))
            counts = list(accumulate(array("b", deltas)))
            deltas = _delta_encode(
                self._piece_counts(word[:num_spaces]) + counts[num_spaces:]
            )
        if len(word) <= _MAX_CACHED_CHARS:
            if len(self._known) >= _REMEMBERED:
                # Evict the newest entries, since common words tend to be cached first.
                for _ in range(_REMEMBERED // 4):
                    self._known.popitem()
            self._known[word] = deltas
        return deltas

    def _piece_counts(self, piece: str) -> list[int]:
        content = piece if self._keeps_spaces else piece.lstrip(_WHITESPACE_CHARS)
        raw = content.encode()
        counts = self._pairs.prefix_counts(raw)
        if content in ("'re", "'ve", "'ll"):
            # The two-character prefix of these contractions splits into two pieces.
            counts[2] = 2
        elif len(raw) > len(content):
            counts = [
                count for count, byte in zip(counts, raw + b" ") if byte & 0xC0 != 0x80
            ]
        return [0] * (len(piece) - len(content)) + counts


def with_token_counts(
    docs: DataFrame,
    counter: PrefixCounter | SentencePieceCounter,
    *,
    budget: int | None = None,
) -> DataFrame:
    """Add each text's ``prefix_table`` and total token count, ``n_tokens``, in one scan with no shuffle.

    If ``budget`` is given, the same pass adds ``chars_within_budget``, the ``longest_prefix`` for that budget.

    Texts are counted in full. A null or empty text has zero tokens and an empty prefix table. Rows are processed
    independently, so duplicate rows get the same result and other columns may be null. Existing columns with these
    names are replaced, and empty input gives empty output.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(counter)
    )
    output_types = {"n_tokens": "bigint", "prefix_table": "binary"} | (
        {} if budget is None else {_WITHIN_BUDGET_COLUMN: "bigint"}
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        tables = [
            broadcast_counter.value.table(text or "") for text in texts.to_pylist()
        ]
        fields = {
            "n_tokens": pa.array([table.sum() for table in tables], pa.int64()),
            "prefix_table": pa.array(
                [table.tobytes() for table in tables], pa.binary()
            ),
        }
        if budget is not None:
            fields[_WITHIN_BUDGET_COLUMN] = pa.array(
                [
                    _longest_prefix_within_budget(_counts(table), budget)
                    for table in tables
                ],
                pa.int64(),
            )
        return to_struct_array(fields)

    struct_col = unique_column_name(docs, "counted")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    result = docs.withColumn(struct_col, make_block_udf(count_tokens, schema)("text"))
    return result.withColumns(
        {name: F.col(struct_col)[name] for name in output_types}
    ).drop(struct_col)


def tokens_in_prefix(table: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of all if fewer. Null if either input is null."""
    return _query_prefix_table(
        lambda counts, length: counts[min(max(length, 0), len(counts) - 1)],
        table,
        n_chars,
    )


def longest_prefix(table: Column | str, budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, or 0 if none. Null if either input is null."""
    return _query_prefix_table(_longest_prefix_within_budget, table, budget)


def truncate_to_budget(counted_df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text from ``with_token_counts`` to its ``longest_prefix``, updating its table and token count.

    A null text stays null, and a null budget leaves the text unchanged.
    """
    length_col = unique_column_name(counted_df, "kept")
    length = F.coalesce(
        longest_prefix("prefix_table", budget), F.length("prefix_table")
    )
    truncated_cols = {
        name: F.substring(name, 1, F.col(length_col))
        for name in ("text", "prefix_table")
    }
    n_tokens = tokens_in_prefix("prefix_table", F.col(length_col))
    return (
        counted_df.withColumn(length_col, length)
        .withColumns(truncated_cols | {"n_tokens": n_tokens})
        .drop(length_col)
    )


class _PickleByValue:
    """Pickles as the wrapped value, including its classes, so that executors do not need this package installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _counts(table: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(table, dtype=np.int32, include_initial=True)


def _longest_prefix_within_budget(counts: np.ndarray, budget: int) -> int:
    return len(counts) - 1 - np.argmax(counts[::-1] <= max(budget, 0))


def _query_prefix_table(
    query_fn: Callable[[np.ndarray, int], int],
    table: Column | str,
    query_arg: Column | int,
) -> Column:
    def look_up(tables: pa.Array, query_args: pa.Array) -> pa.Array:
        results = [None] * len(tables)
        for row, (deltas, arg) in enumerate(zip(tables, query_args.to_pylist())):
            if deltas.is_valid and arg is not None:
                results[row] = int(
                    query_fn(_counts(np.frombuffer(deltas.as_py(), np.int8)), arg)
                )
        return pa.array(results, pa.int64())

    return F.arrow_udf(look_up, "bigint")(table, F.lit(query_arg).cast("bigint"))


def _delta_encode(counts: Iterable[int]) -> bytes:
    return array("b", [after - before for before, after in pairwise(counts)]).tobytes()


def _get_pipeline_steps(component: dict | None, field: str) -> list[dict]:
    return component.get(field, [component]) if component else []


def _keeps_spaces(spec: dict) -> bool:
    match _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _SPLIT_PATTERN_NO_SPACES
        ):
            return False
    raise ValueError(
        "the tokenizer splits texts in a way for which prefixes cannot be counted"
    )


def _characters(end: int) -> str:
    return np.r_[1:0xD800, 0xE000:end].astype("<u4").tobytes().decode("utf-32-le")


def _build_lowercase_map() -> dict[int, str]:
    """Build the ``tokenizers`` lowercase mapping, which differs from Python's for Σ and recently added letters."""
    characters = _characters(_CASED_CODE_POINT_LIMIT)
    lowered = normalizers.Lowercase().normalize_str("\0".join(characters)).split("\0")
    return {
        ord(char): lower for char, lower in zip(characters, lowered) if lower != char
    }


def _compile_with_library_classes(
    pattern: str, get_class_members: Callable[[str, str], str]
) -> regex.Pattern:
    """Compile ``pattern`` so that its letter and number classes match the tokenizer library's Unicode version."""
    # Higher Unicode planes contain no letters or numbers.
    characters = _characters(0x40000)
    for char_class in (r"\p{L}", r"\p{N}"):
        mismatches = set(get_class_members(char_class, characters)) ^ set(
            regex.findall(char_class, characters)
        )
        pattern = pattern.replace(
            char_class, f"[{char_class}~~{_to_character_class(mismatches)}]"
        )
    return regex.compile(pattern, regex.VERSION1)


def _to_character_class(characters: set[str]) -> str:
    code_points = np.array(sorted(map(ord, characters)), np.int64)
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return (
        "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"
        if characters
        else r"[^\s\S]"
    )
