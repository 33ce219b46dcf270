"""Mask matches in JSON text while preserving all other characters exactly."""

import json
import re
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textgate.functions.scanner import Scanner

MASKED_TYPE = "struct<text:string, masked:bigint>"

# For valid JSON only: a string literal (plus the colon if it is a key), and one literal or escaped character in it.
_JSON_STRING_PATTERN = re.compile(r'"((?:[^"\\]++|\\.)*+)"([ \t\r\n]*+:)?')
_JSON_CHAR_PATTERN = re.compile(r"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.|.")


def mask_payloads(
    payloads: pa.Array, strings: pa.Array, scanner: Scanner, lowercased: bool, mask: str
) -> pa.Array:
    """Evaluate ``Matcher.masked_json`` on an Arrow batch and its ``strings``. Only matching rows are rewritten."""
    payloads = payloads.cast(pa.string())
    values = strings.flatten()
    offsets = strings.offsets.to_numpy()
    match_flags = scanner.covered(values)
    if lowercased:
        match_flags = {
            index: _align_marks_to_original(flags, values[index].as_py())
            for index, flags in match_flags.items()
        }
    counts = np.zeros(len(payloads), np.int64)
    for index, flags in match_flags.items():
        counts[np.searchsorted(offsets, index, "right") - 1] += sum(flags)

    has_match = counts > 0
    escaped_mask = json.dumps(mask, ensure_ascii=False)[1:-1]
    matched_rows = zip(
        payloads.filter(has_match).to_pylist(), offsets[:-1][has_match].tolist()
    )
    masked = pa.array(
        [
            _mask_payload(text, offset, match_flags, escaped_mask)
            for text, offset in matched_rows
        ],
        pa.string(),
    )
    texts = pc.replace_with_mask(payloads, pa.array(has_match), masked)
    return pa.StructArray.from_arrays(
        [texts, pa.array(counts)], ["text", "masked"], mask=strings.is_null()
    )


def _align_marks_to_original(flags: bytearray, text: str) -> bytearray:
    """Map match flags from the lowercased text back to ``text``. Only U+0130 lowercases to two characters."""
    if len(flags) == len(text):
        return flags
    offsets = accumulate((1 + (character == "İ") for character in text), initial=0)
    return bytearray(any(flags[start:end]) for start, end in pairwise(offsets))


def _mask_payload(
    text: str, start_index: int, match_flags: dict[int, bytearray], mask: str
) -> str:
    """Mask a single payload whose string values are indexed from ``start_index`` in ``match_flags``."""
    value_indices = count(start_index)

    def mask_string(match: re.Match) -> str:
        if match[2] or not (flags := match_flags.get(next(value_indices))):
            return match[0]
        characters = zip(_JSON_CHAR_PATTERN.findall(match[1]), flags, strict=True)
        return (
            '"'
            + "".join(
                mask if is_matched else raw_char for raw_char, is_matched in characters
            )
            + '"'
        )

    return _JSON_STRING_PATTERN.sub(mask_string, text)
