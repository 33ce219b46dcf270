"""Library-wide lowercasing that matches Spark's ``lower``.

Spark and Python each ship their own Unicode version and disagree on characters that only one of them defines.
Spark is queried once to find those characters, and Python code then uses Spark's mappings for them.
"""

import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Cased letters occur only in the first two Unicode planes. Surrogates are excluded because they are not characters.
CASED_PLANE_CODE_POINTS = (*range(0xD800), *range(0xE000, 0x20000))

# Capital sigma lowercases to final sigma at the end of a word, so it also matters whether an adjacent character is
# cased, case-ignorable or neither. These are proxies for the three classes, keyed by the lowercased sigmas of _probe.
_SIGMA_CONTEXT_PROXIES = {"ςς": "a", "σς": "'", "σσ": " "}


def lower(text: str) -> str:
    """Lowercase ``text`` as Spark would. Requires an active session; pass ``lowercaser()`` to tasks instead."""
    return text.lower() if text.isascii() else lowercaser()(text)


@cache
def lowercaser() -> Callable[[str], str]:
    """Return a function that matches Spark's ``lower`` and can be sent to executors."""
    characters = [
        chr(code_point) for code_point in CASED_PLANE_CODE_POINTS if code_point > 0x7F
    ]
    probes = "\0".join(map(_probe, characters))
    spark_results = (
        SparkSession.active()
        .range(0, 1, 1, 1)
        .select(F.lower(F.lit(probes)))
        .first()[0]
        .split("\0")
    )
    mismatches = {
        character: spark_result.split("\n")
        for character, spark_result, python_result in zip(
            characters, spark_results, probes.lower().split("\0")
        )
        if spark_result != python_result
    }
    if not mismatches:
        return str.lower
    overrides = {
        character: unprefixed[:-1] for character, (unprefixed, _) in mismatches.items()
    }
    proxies = {
        ord(character): _SIGMA_CONTEXT_PROXIES[unprefixed[-1] + prefixed[-1]]
        for character, (unprefixed, prefixed) in mismatches.items()
    }
    mismatch_pattern = re.compile(f"[{''.join(mismatches)}]")

    def lower_like_spark(text: str) -> str:
        if text.isascii() or not mismatch_pattern.search(text):
            return text.lower()
        # U+0130 is the only character that expands when lowercased. Replace it first to keep positions aligned.
        text = text.replace("İ", "İ".lower())
        return "".join(map(overrides.get, text, text.translate(proxies).lower()))

    return lower_like_spark


def _probe(character: str) -> str:
    return f"{character}Σ\nA{character}Σ"
