"""Regex prefilter that rules out most text before it reaches the automaton.

Arrow runs each regex as a DFA with a fixed-size state cache. While all states fit, this is up to ten times as fast as
the automaton; once the cache overflows, it can be far slower. A word list is therefore split into expressions that fit
the cache for any input, and the prefilter is skipped if that would take too many expressions.
"""

import os
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import cache
from itertools import islice

from textgate.functions.casing import CASED_PLANE_CODE_POINTS

# Each expression costs one pass over the text. Above this limit, the automaton alone is faster.
MAX_EXPRESSIONS = 6

# Usable size of the DFA cache. Each state costs a fixed overhead plus one pointer per distinct pattern byte value.
_DFA_CACHE_BYTES = 2_000_000
_DFA_STATE_BYTES = 100
_POINTER_BYTES = 8

# The prefilter matches only a prefix of this length, which is selective enough. The automaton checks the full pattern.
_PREFIX_LENGTH = 16

_NEVER_MATCH_PATTERN = r"[^\x00-\x{10ffff}]"


def build_regex_prefilter(
    patterns: Collection[str],
    case_sensitive: bool,
    lower: Callable[[str], str] = str.lower,
) -> list[str] | None:
    """Build RE2 expressions with no false negatives and few false positives, or return None if too many are needed.

    If case-insensitive, the patterns must already be lowercased with ``lower``; the expressions match unmodified text.
    """
    if not patterns:
        return [_NEVER_MATCH_PATTERN]
    groups = list(
        islice(
            _group_prefixes(sorted({pattern[:_PREFIX_LENGTH] for pattern in patterns})),
            MAX_EXPRESSIONS + 1,
        )
    )
    if len(groups) > MAX_EXPRESSIONS:
        return None
    return [
        _build_alternation(group, None if case_sensitive else lower) for group in groups
    ]


def _group_prefixes(prefixes: list[str]) -> Iterator[list[str]]:
    """Split sorted prefixes into groups whose DFA fits the cache, assuming one state per distinct byte prefix."""
    group, num_states, byte_values = [], 0, set()
    for prefix in prefixes:
        prefix_bytes = set((prefix + prefix.upper()).encode().lower())
        state_bytes = _DFA_STATE_BYTES + _POINTER_BYTES * len(
            byte_values | prefix_bytes
        )
        if num_states * state_bytes > _DFA_CACHE_BYTES:
            yield group
            group, num_states, byte_values = [], 0, set()
        common_prefix = os.path.commonprefix([prefix, group[-1]]) if group else ""
        num_states += len(prefix.removeprefix(common_prefix).encode())
        byte_values |= prefix_bytes
        group.append(prefix)
    yield group


def _build_alternation(prefixes: list[str], lower: Callable[[str], str] | None) -> str:
    branches = [
        "".join(_character_class(char, lower) for char in prefix) for prefix in prefixes
    ]
    # U+0130 lowercases to two characters, which a character class cannot express, so any text with it is a candidate.
    return "|".join([*branches, "İ"] if lower else branches)


@cache
def _character_class(char: str, lower: Callable[[str], str] | None) -> str:
    variants = (
        char + _build_inverse_lowercase_map(lower).get(char, "") if lower else char
    )
    return (
        "["
        + "".join(
            variant if variant.isalnum() else rf"\x{{{ord(variant):x}}}"
            for variant in variants
        )
        + "]"
    )


@cache
def _build_inverse_lowercase_map(lower: Callable[[str], str]) -> dict[str, str]:
    """Map each character to the others that lowercase to it. Sigma (U+03A3) becomes U+03C2 only at a word's end."""
    inverse_map = defaultdict(str, {"ς": "Σ"})
    for char in map(chr, CASED_PLANE_CODE_POINTS):
        if lower(char) != char:
            inverse_map[lower(char)] += char
    return dict(inverse_map)
