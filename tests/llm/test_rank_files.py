import os
import random
from base64 import b64decode, b64encode
from pathlib import Path

import numpy as np
import pytest
from tiktoken import Encoding

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.llm.test_token_counts import TEXT_FRAGMENTS
from tests.support import rows
from textgate.llm.rank_files import TiktokenCounter
from textgate.llm.token_counts import truncate_to_budget, with_token_counts

PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def path(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def counter(path):
    return TiktokenCounter(path.name)


@pytest.fixture(scope="module")
def library(path):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Encoding(
        path.name,
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def reference_token_counts(tokenizer, texts):
    return [len(tokenizer.encode_ordinary(text or "")) for text in texts]


def test_prefix_counts_match_reference_tokenizer(counter, library):
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in library.token_byte_values()]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9)))
        for fragments in (TEXT_FRAGMENTS, tokens)
        for _ in range(2000)
    ]
    for text in [*texts, prose(1, 80), "a" * 200, "-" * 150, " " * 70 + "x"]:
        prefixes = [text[:end] for end in range(len(text) + 1)]
        assert [0, *np.cumsum(counter.table(text))] == reference_token_counts(
            library, prefixes
        ), ascii(text)


def test_character_classes_match_reference_tokenizer(counter, library):
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"a{chr(code_point)}'s " for code_point in code_points[i : i + 50])
        for i in range(0, len(code_points), 50)
    ]
    assert [counter.table(text).sum() for text in texts] == reference_token_counts(
        library, texts
    )


def test_counts_and_truncates_edge_case_and_long_texts(spark, counter, library):
    texts = [*EDGE_CASE_TEXTS, prose(2, 60_000)]
    counts_df = with_token_counts(documents(spark, texts), counter)
    assert rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(library, texts))
    )
    _, truncated_texts, counts = zip(
        *rows(truncate_to_budget(counts_df, 7), "doc_id", "text", "n_tokens")
    )
    assert (
        list(counts) == reference_token_counts(library, truncated_texts)
        and max(counts) == 7
    )


@pytest.mark.parametrize(
    "tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"abc"], [*BYTE_TOKENS, b"abc", b"ab"]]
)
def test_rejects_unsupported_rank_file(tmp_path, tokens):
    lines = (b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(tokens))
    (tmp_path / "other.tiktoken").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="tokenizer"):
        TiktokenCounter(str(tmp_path / "other.tiktoken"))
