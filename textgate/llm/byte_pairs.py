"""Byte-pair encoding (BPE) of all prefixes of a string in one pass, using dynamic programming.

Dropping the last token of a prefix's encoding gives the encoding of a shorter prefix (Berglund and van der Merwe,
2023). It is therefore enough to track each prefix's last token: the token count is one more than that of the prefix
preceding that token. The last token starts as the last byte and is repeatedly merged leftwards. Its merge candidates
are the last token of the preceding prefix, which is already in the DP table, and that token's right descendants.
"""

from collections import defaultdict
from collections.abc import Sequence

# In a byte-level vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_SYMBOL = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]


def as_symbols(token: bytes) -> str:
    """Convert ``token`` to its string representation in a byte-level vocabulary."""
    return "".join(_BYTE_TO_SYMBOL[byte] for byte in token)


class BpeVocabulary:
    """A BPE vocabulary built from byte-level ``merges``. ``word_end`` is the optional end-of-word suffix.

    Token IDs are assigned in creation order, starting with the bytes, so a lower ID also means an earlier merge.
    """

    def __init__(self, merges: Sequence[Sequence[str]], word_end: str = ""):
        alphabet = dict.fromkeys(
            symbol + suffix for suffix in ("", word_end) for symbol in _BYTE_TO_SYMBOL
        )
        token_ids = {symbol: token_id for token_id, symbol in enumerate(alphabet)}
        self._closing = token_ids[_BYTE_TO_SYMBOL[0] + word_end]
        self._lengths = [1] * len(alphabet)
        self._right_halves = [None] * len(alphabet)
        merge_table = defaultdict(dict)
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            token_ids[left + right] = merge_table[token_ids[right]][token_ids[left]] = (
                len(token_ids)
            )
            self._lengths.append(
                self._lengths[token_ids[left]] + self._lengths[token_ids[right]]
            )
            self._right_halves.append(token_ids[right])
        self._merged_by_right_half = [
            merge_table.get(token) for token in range(len(token_ids))
        ]

    def prefix_counts(self, piece: bytes) -> list[int]:
        """Return the token count of each prefix (lengths 0 to ``len(piece)``) when encoded as a complete piece."""
        last_tokens = [None]
        inner_counts = [0]
        counts = [0]
        for byte in piece:
            end_token = self._grown(self._closing + byte, last_tokens)
            inner_token = self._grown(byte, last_tokens)
            counts.append(inner_counts[-self._lengths[end_token]] + 1)
            inner_counts.append(inner_counts[-self._lengths[inner_token]] + 1)
            last_tokens.append(inner_token)
        return counts

    def _grown(self, token: int, last_tokens: list[int | None]) -> int:
        """Merge a single-byte ``token`` leftwards as far as possible, given the last token of each earlier prefix."""
        no_merge = len(self._lengths)
        while merges_by_left := self._merged_by_right_half[token]:
            left = last_tokens[-self._lengths[token]]
            parent = no_merge
            best_merge = None
            while left is not None:
                # A right child is only available for merges that precede the one creating its parent.
                if merges_by_left.get(left, no_merge) < parent:
                    best_merge = merges_by_left[left]
                parent, left = left, self._right_halves[left]
            if best_merge is None:
                break
            token = best_merge
        return token
