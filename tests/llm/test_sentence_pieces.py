import os
import pickle
import random
import subprocess
import sys

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import rows
from textgate.llm import queries, sentence_pieces, token_counts
from textgate.llm.sentence_pieces import SentencePieceCounter
from textgate.llm.token_counts import truncate_to_budget, with_token_counts

MODEL_FILE = "piece_bpe_32k.model"

# Covers runs of spaces (whose pieces have tied scores), special tokens, and characters that need byte fallback.
TEXT_FRAGMENTS = [
    *"a e the ing aaaa ab - == 1 23 <s> </s> <0x41> ▁ é 漢 鼙 😀 🦩".split(),
    *" \n\t\x00́",
    "  ",
    " " * 7,
]


@pytest.fixture(scope="module")
def counter():
    return SentencePieceCounter(MODEL_FILE)


@pytest.fixture(scope="module")
def encoded_sizes():
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"
    )
    return lambda texts: list(
        map(len, tokenizer.encode([text or "" for text in texts], num_threads=1))
    )


def test_prefix_counts_match_reference_tokenizer(encoded_sizes, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED", 500)
    rng = random.Random(1)
    counter = SentencePieceCounter(MODEL_FILE)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    for text in [
        *texts,
        prose(1, 80),
        "a" * 200,
        "ab" * 99,
        "-" * 150,
        " " * 70 + "x",
        "internationalization",
    ]:
        expected = encoded_sizes(text[:end] for end in range(len(text) + 1))
        assert [0, *np.cumsum(counter.table(text))] == expected, ascii(text)


def test_counts_long_unbroken_texts_and_unicode_range_exactly(counter, encoded_sizes):
    unicode_text = "".join(
        map(
            chr,
            [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x110000, 97)],
        )
    )
    texts = ["ab" * 100_000, " " * 100_000 + "x", unicode_text]
    assert [counter.table(text).sum() for text in texts] == encoded_sizes(texts)


def test_counts_and_truncates_edge_case_and_supplied_texts(
    spark, supplied_data, counter, encoded_sizes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            text
            for (text,) in rows(
                queries.read_corpus_table(spark, supplied_data, "documents"), "text"
            )
        ),
    ]
    counts_df = with_token_counts(documents(spark, texts), counter)
    assert rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(encoded_sizes(texts))
    )
    truncated_texts, counts = zip(
        *rows(truncate_to_budget(counts_df, 100), "text", "n_tokens")
    )
    assert list(counts) == encoded_sizes(truncated_texts) and max(counts) == 100


@pytest.mark.parametrize(
    ("method", "stand_in"), [("normalize", str.strip), ("encode", list)]
)
def test_rejects_model_with_unsupported_normalization_or_encoding(
    monkeypatch, method, stand_in
):
    monkeypatch.setattr(SentencePieceProcessor, method, staticmethod(stand_in))
    with pytest.raises(ValueError, match="tokenizer"):
        SentencePieceCounter(MODEL_FILE)


def test_counter_unpickles_without_package_installed(tmp_path, counter):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).table('the end').sum())"
    payload = pickle.dumps(token_counts._PickleByValue(counter))
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-I", "-c", script], input=payload, cwd=tmp_path
            )
        )
        == 2
    )
