"""Exact greedy word selection in a few passes over the data, instead of one pass per word.

Selecting a word changes the scores of the others, so the naive algorithm needs one Spark job per step. Here each pass
uses a speculative *plan* for the next steps, and Spark aggregates the current scores together with the score deltas
of each planned step. Replaying the greedy rule on those aggregates is exact for as long as it matches the plan, plus
one more step. The rest of the replay is an estimate and becomes the next plan. Only the aggregates are collected to
the driver: at most one row per word and planned step, regardless of the number of requests.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Maximum number of steps planned ahead in one pass.
LOOKAHEAD = 256

# The lookahead is reduced if a pass would collect more aggregate rows than this, excluding one base score per word.
MAX_TOTALS = 1_000_000

# Maps the selected words and the plan to rows (word, after, change). Rows with a null `after` sum to the word's
# current score. The others sum to its score delta when `after` is selected, assuming the plan holds up to that step.
ScoreChanges = Callable[[list[str], list[str]], DataFrame]


def greedy_steps(
    score_changes: ScoreChanges, list_size: int, lookahead: int = LOOKAHEAD
) -> Iterator[tuple[str, int]]:
    """Yield the top ``(word, score)`` at each step until no score is positive. Ties are broken lexicographically."""
    selected, plan = [], []
    while True:
        totals = (
            score_changes(selected, plan)
            .groupBy("word", "after")
            .agg(F.sum("change"))
            .collect()
        )
        steps = _replay_steps(
            totals, min(lookahead, MAX_TOTALS // max(list_size, 1)) + 1
        )
        words = [word for word, _ in steps]
        common_prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(plan, words)))
        )
        yield from steps[: common_prefix_len + 1]
        if common_prefix_len == len(steps):
            return
        selected = selected + words[: common_prefix_len + 1]
        plan = words[common_prefix_len + 1 :]


def _replay_steps(totals: list[Row], max_steps: int) -> list[tuple[str, int]]:
    scores, deltas = Counter(), defaultdict(Counter)
    for word, after, delta in totals:
        if after is None:
            scores[word] += delta
        else:
            # The delta is symmetric: the two words share the same requests whichever is selected first.
            deltas[after][word] += delta
            deltas[word][after] += delta

    steps = {}
    while len(steps) < max_steps:
        candidates = [
            (-score, word)
            for word, score in scores.items()
            if score > 0 and word not in steps
        ]
        if not candidates:
            break
        _, best_word = min(candidates)
        steps[best_word] = scores[best_word]
        scores.update(deltas[best_word])
    return list(steps.items())
