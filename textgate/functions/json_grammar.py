"""A strict JSON parser (RFC 8259) that uses an explicit stack to support arbitrary nesting depth.

This is the slow path, used when Python's parser hits the recursion limit and to diagnose why a payload is malformed.
"""

import json
import re
from typing import Any

CUT_OFF = "cut_off"
REPEATED_KEY = "repeated_key"
NOT_JSON = "not_json"
ERROR_CAUSES = (CUT_OFF, REPEATED_KEY, NOT_JSON)

WHITESPACE = " \t\n\r"

_STRING_PREFIX_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"
_TOKEN = re.compile(
    rf"""[{WHITESPACE}]*+(?:
        (?P<mark>[][{{}}:,])
      | (?P<string>{_STRING_PREFIX_PATTERN}")
      | (?P<scalar>true|false|null|{_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![.eE]))
    )""",
    re.VERBOSE,
)

# Patterns for string and scalar tokens truncated by the end of the input.
_PARTIAL_TOKEN_PATTERNS = {
    "string": re.compile(rf"{_STRING_PREFIX_PATTERN}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?"),
    "scalar": re.compile(
        rf"t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?|-|{_INTEGER_PATTERN}(?:\.|(?:\.[0-9]++)?[eE][+-]?)"
    ),
}

_VALUE_START_TOKENS = frozenset({"string", "scalar", "[", "{"})
_LITERALS = {"true": True, "false": False, "null": None}


class JsonParseError(ValueError):
    """A parse failure whose only argument is the cause: ``CUT_OFF`` for truncated JSON, ``REPEATED_KEY`` for
    well-formed JSON with a duplicate key, or ``NOT_JSON`` for anything else, including blank text.
    """


def parse_json_iteratively(text: str) -> Any:
    """Parse ``text`` as JSON, returning all numbers as floats."""
    root: list = []
    stack, key, has_duplicate_key, expected, pos = (
        [root],
        None,
        False,
        _VALUE_START_TOKENS,
        0,
    )
    while token := _TOKEN.match(text, pos):
        lexeme = token[token.lastgroup]
        container = stack[-1]
        pos = token.end()
        kind = lexeme if token.lastgroup == "mark" else token.lastgroup
        if kind not in expected:
            raise JsonParseError(NOT_JSON)
        if kind in (":", ","):
            expected = (
                {"string"}
                if kind == "," and type(container) is dict
                else _VALUE_START_TOKENS
            )
        elif kind in ("]", "}"):
            stack.pop()
            expected = _expected_after_value(stack)
        elif type(container) is dict and key is None:
            key, expected = json.loads(lexeme), {":"}
            has_duplicate_key |= key in container
        else:
            value = _value(kind, lexeme)
            if type(container) is dict:
                container[key], key = value, None
            else:
                container.append(value)
            if kind in ("[", "{"):
                stack.append(value)
                expected = (
                    _VALUE_START_TOKENS | {"]"} if kind == "[" else {"string", "}"}
                )
            else:
                expected = _expected_after_value(stack)

    if remainder := text[pos:].lstrip(WHITESPACE):
        is_truncated = any(
            kind in expected and pattern.fullmatch(remainder)
            for kind, pattern in _PARTIAL_TOKEN_PATTERNS.items()
        )
        raise JsonParseError(CUT_OFF if is_truncated else NOT_JSON)
    if expected:
        raise JsonParseError(CUT_OFF if root else NOT_JSON)
    if has_duplicate_key:
        raise JsonParseError(REPEATED_KEY)
    return root[0]


def _value(kind: str, lexeme: str) -> Any:
    if kind == "scalar":
        return _LITERALS[lexeme] if lexeme in _LITERALS else float(lexeme)
    return json.loads(lexeme) if kind == "string" else [] if kind == "[" else {}


def _expected_after_value(stack: list) -> set[str]:
    return set() if len(stack) == 1 else {",", "]" if type(stack[-1]) is list else "}"}
