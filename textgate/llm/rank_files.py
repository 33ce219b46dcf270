"""Build ``token_counts`` prefix tables from ``tiktoken`` rank files.

A rank file lists tokens but no merge rules: the encoder repeatedly merges the adjacent pair that forms the lowest-ranked
token. No merge crosses the boundary of a token that is formed later, so a token is always formed from the same pair,
the last one merged when that token is encoded on its own. This recovers the merge list required by the dynamic
programming algorithm in ``byte_pairs``.
"""

from base64 import b64decode
from itertools import pairwise

from tiktoken import Encoding

from textgate.llm.byte_pairs import as_symbols
from textgate.llm.token_counts import PrefixCounter

_SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


class TiktokenCounter(PrefixCounter):
    """Prefix token counter for a ``.tiktoken`` file, assuming the default byte-level BPE pre-tokenizer.

    The file does not store its pre-tokenization regex, so a vocabulary intended for a different one cannot be detected.
    Counts match ``encode_ordinary``, meaning special tokens are treated as plain text. A file is rejected if any byte
    lacks a token, or if a multi-byte token cannot be formed by merging two lower-ranked tokens.
    """

    @staticmethod
    def _spec(content: bytes) -> dict:
        fields = content.split()
        ranks = dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        if not _SINGLE_BYTE_RANKS.keys() <= ranks.keys():
            raise ValueError("the tokenizer lacks a token for some byte")
        merges = [
            _find_merge_pair(token, ranks)
            for token in sorted(ranks, key=ranks.get)
            if len(token) > 1
        ]
        return {
            "model": {"type": "BPE", "merges": merges, "end_of_word_suffix": None},
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            },
            "normalizer": None,
            "added_tokens": [],
        }

    @staticmethod
    def _members(char_class: str, characters: str) -> str:
        # tiktoken drops text that the pattern does not match, so a round trip keeps only characters in the class.
        encoding = Encoding(
            char_class,
            pat_str=f"{char_class}+",
            mergeable_ranks=_SINGLE_BYTE_RANKS,
            special_tokens={},
        )
        return encoding.decode(encoding.encode_ordinary(characters))


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> list[str]:
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        min_rank, index = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if min_rank >= token_rank:
            raise ValueError(
                f"the tokenizer's token {token!r} does not arise from two of lower rank"
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return list(map(as_symbols, parts))
