"""Build ``token_counts`` prefix tables for SentencePiece BPE models using dynamic programming.

These models always merge the adjacent pair that forms the highest-scoring piece, so a piece can result from several
merge orders. Even so, a sequence of pieces is a valid encoding if and only if every adjacent pair is *compatible*:
encoding the pair on its own returns the same two pieces. The last piece of a prefix is therefore the unique piece
ending there that is compatible with the last piece of the prefix before it.
"""

import os
import re
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

# The SentencePiece space marker, and a pattern for a word with its leading spaces. No piece spans two such words.
_SPACE = "▁"
_WORDS = re.compile(f"{_SPACE}*+[^{_SPACE}]+|{_SPACE}+")

# Probe text that any kind of normalization would change.
_UNTIDY = "  Ａ\té  É\xa0ﬁ\n "

# Per-worker cache limits: the maximum entries in each of the pair and word caches, and the longest word to cache.
_REMEMBERED = 300_000
_REMEMBERED_CHARS = 48


class SentencePieceCounter:
    """Computes prefix tables for a BPE ``.model`` file with byte fallback and no normalization.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable. Counts match the
    ``sentencepiece`` library without BOS and EOS tokens, whose literal strings are treated as ordinary text.
    Unsupported models raise ``ValueError``.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(
            model_file=str(Path(os.environ.get("TOKENIZER_DIR", ""), path))
        )
        special_checks = model.is_byte, model.is_control, model.is_unknown
        regular_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        self._costs = {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in regular_ids
        }
        self._endings = {
            piece[start:] for piece in self._costs for start in range(len(piece))
        }
        self._opening = model.normalize("a").removesuffix("a")
        self._pairs: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        # The library does not expose the encoding algorithm, so validate it on text sampled across the vocabulary.
        probe_text = "".join(list(self._costs)[::7]) + "\U0010fffd"
        if (
            model.normalize(_UNTIDY) != self._opening + _UNTIDY.replace(" ", _SPACE)
            or any(_SPACE in piece.lstrip(_SPACE) for piece in self._costs)
            or self.table(probe_text).sum() != len(model.encode(probe_text))
        ):
            raise ValueError(
                f"{path} is not a plain BPE tokenizer with byte fallback and without normalization"
            )

    def table(self, text: str) -> np.ndarray:
        """Return the prefix table of ``text``: the change in token count as each character is appended."""
        if not text:
            return np.zeros(0, np.int8)
        deltas = bytearray()
        for match in _WORDS.finditer(self._opening + text.replace(" ", _SPACE)):
            deltas += self._known.get(match[0]) or self._learn(match[0])
        table = np.frombuffer(deltas, np.int8)
        text_start = len(self._opening)
        table[text_start] += table[:text_start].sum()
        return table[text_start:]

    def _learn(self, word: str) -> bytes:
        piece_lengths = array("H", [0])
        counts = array("i", [0])
        deltas = array("b")
        for end in range(1, len(word) + 1):
            piece = self._last_piece(word, end, piece_lengths)
            counts.append(
                counts[-len(piece)]
                + (1 if piece in self._costs else len(piece.encode()))
            )
            piece_lengths.append(len(piece))
            deltas.append(counts[-1] - counts[-2])
        return (
            _cache_put(self._known, word, bytes(deltas))
            if len(word) <= _REMEMBERED_CHARS
            else bytes(deltas)
        )

    def _last_piece(self, word: str, end: int, piece_lengths: array) -> str:
        """Return the last piece of ``word[:end]``, given the length of the last piece of each shorter prefix."""
        min_start = end - 1
        while min_start and word[min_start - 1 : end] in self._endings:
            min_start -= 1
        for start in range(min_start, end - 1):
            piece = word[start:end]
            if piece in self._costs and self._are_compatible(
                word[start - piece_lengths[start] : start], piece
            ):
                return piece
        return word[end - 1]

    def _are_compatible(self, left: str, right: str) -> bool:
        """Return whether encoding ``left + right`` ends in ``right``. ``left`` is empty at the start of a word."""
        if (cached := self._pairs.get((left, right))) is not None:
            return cached
        parts, costs = list(left + right), self._costs
        while merges := [
            (costs[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in costs
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return _cache_put(self._pairs, (left, right), parts[-1] == right)


def _cache_put(cache: dict, key, value):
    if len(cache) >= _REMEMBERED:
        # Evict the newest entries, since frequent keys tend to be inserted early.
        for _ in range(_REMEMBERED // 4):
            cache.popitem()
    cache[key] = value
    return value
