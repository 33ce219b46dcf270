"""Tokenization for reports and models. Screening does not tokenize text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER_TOKEN_PATTERN = r"\p{L}+"


def distinct_tokens(
    strings: Column | str, token_pattern: str = LETTER_TOKEN_PATTERN
) -> Column:
    """Return the distinct matches of ``token_pattern`` (by default, runs of letters) in the lowercased ``strings``."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.array_join(strings, " ")), F.lit(token_pattern), 0
        )
    )
