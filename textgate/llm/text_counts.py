"""Compute document-level counts used to distinguish prose from low-quality text."""

import string

import numpy as np

from textgate.llm.blocks import (
    GOLDEN_RATIO_64,
    Spans,
    TextBlock,
    offsets_to_group_ids,
    run_start_mask,
    window_hashes,
)

# A word counts as repeated if it is part of an n-gram of this length that occurs more than once in the same text.
REPEAT_WINDOW = 8

# The byte values included in each count. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}

COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_triples",
    "n_doubled_words",
)


def compute_text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute every count in ``COUNT_COLUMNS`` for each text in ``block``.

    ``n_lines`` counts lines with at least one word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_dup_triples`` likewise counts duplicate word trigrams, whereas ``n_repeat_words`` also includes the first
    occurrence of a repeated n-gram. ``n_doubled_words`` counts words that equal the preceding word.
    """
    words = block.words()
    hashes = block.hashes(words)
    text_ids = words.owners()
    histogram = np.bincount(
        offsets_to_group_ids(block.bounds) * 256 + block.data,
        minlength=block.size * 256,
    ).reshape(-1, 256)
    n_lines, n_dup_lines = _count_lines(block, words)
    trigrams, trigram_starts = window_hashes(hashes, text_ids, 3)
    return {
        "n_words": words.counts(),
        **{
            name: histogram[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": np.bincount(
            text_ids[_repeated_window_mask(hashes, text_ids)], minlength=block.size
        ),
        "n_dup_triples": _count_duplicates(
            trigrams, text_ids[trigram_starts], block.size
        ),
        "n_doubled_words": np.bincount(
            text_ids[~run_start_mask(hashes, text_ids)], minlength=block.size
        ),
    }


def _count_lines(block: TextBlock, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = block.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    hashes = block.hashes(lines)[has_words]
    text_ids = lines.owners()[has_words]
    return np.bincount(text_ids, minlength=block.size), _count_duplicates(
        hashes, text_ids, block.size
    )


def _group_within_texts(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes within each text, and a mask of the group starts in that order."""
    keys = hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    return order, run_start_mask(keys[order])


def _count_duplicates(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    order, is_group_start = _group_within_texts(hashes, text_ids)
    return np.bincount(text_ids[order[~is_group_start]], minlength=n_texts)


def _repeated_window_mask(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    windows, window_starts = window_hashes(hashes, text_ids, REPEAT_WINDOW)
    order, is_group_start = _group_within_texts(windows, text_ids[window_starts])
    repeated_starts = window_starts[
        order[~(is_group_start & np.roll(is_group_start, -1))]
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
