import json
import os
import pickle
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_final_plan, rows
from textgate.llm import queries, token_counts
from textgate.llm.token_counts import (
    PrefixCounter,
    longest_prefix,
    tokens_in_prefix,
    truncate_to_budget,
    with_token_counts,
)

# Covers contractions, full and partial special tokens, whitespace, and characters changed by lowercasing or NFC.
TEXT_FRAGMENTS = [
    *"a e the aaaa ' 're 'LL r s ! = < > 1 23 <|endoftext|> <|startoftext|> <| İ Σ ß 漢 😀".split(),
    *" \n\t\x00\x1c\x85\xa0\u180e\u2000\u200b",
    *"\u0301\u0323\u0338\u0344\u0958\u09be\u09c7\u0f73\u1100\u1161\u11a8가\u212b\ua7cb\U00010d50",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_token_counts(tokenizer, texts):
    return list(
        map(
            len,
            tokenizer.encode_batch(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


def prefix_token_counts(tokenizer, text):
    return reference_token_counts(
        tokenizer, [text[:end] for end in range(len(text) + 1)]
    )


def test_prefix_counts_match_reference_tokenizer(counter, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(3000)
    ]
    texts += [
        prose(1, 80),
        "a" * 200,
        "ab" * 99,
        "-" * 150,
        " " * 70 + "x",
        "internationalization",
    ]
    for text in texts:
        assert [0, *np.cumsum(counter.table(text))] == prefix_token_counts(
            library, text
        ), ascii(text)


def test_character_classes_and_normalization_match_reference_tokenizer(
    counter, library
):
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"a{chr(code_point)}! " for code_point in code_points[i : i + 50])
        for i in range(0, len(code_points), 50)
    ]
    assert [counter.table(text).sum() for text in texts] == reference_token_counts(
        library, texts
    )


def test_counts_long_unbroken_texts_exactly_in_linear_time(counter, library):
    texts = [
        "ab" * 100_000,
        "漢字" * 30_000,
        "e\u0301" * 30_000,
        "a" + "\u0301\u0323" * 30_000,
        " " * 100_000 + "x",
    ]
    assert [counter.table(text).sum() for text in texts] == reference_token_counts(
        library, texts
    )


def test_persisted_prefix_tables_support_lookups_without_text_column(
    spark, tmp_path, counter, library
):
    texts = [prose(seed, 12) + " Σ <|endoftext|> we're" for seed in range(4)]
    with_token_counts(documents(spark, texts), counter).select(
        "doc_id", "prefix_table"
    ).write.parquet(f"{tmp_path}/t")
    lookup_df = spark.read.parquet(f"{tmp_path}/t").withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(150)))
    )
    lookup_columns = tokens_in_prefix("prefix_table", F.col("n")), longest_prefix(
        "prefix_table", F.col("n")
    )
    counts_by_doc = [prefix_token_counts(library, text) for text in texts]
    assert rows(
        lookup_df.select(
            "doc_id",
            "n",
            lookup_columns[0].alias("tokens"),
            lookup_columns[1].alias("chars"),
        )
    ) == [
        (
            doc_id,
            n,
            prefix_counts[: n + 1][-1],
            max(end for end, count in enumerate(prefix_counts) if count <= n),
        )
        for doc_id, prefix_counts in enumerate(counts_by_doc)
        for n in range(151)
    ]


def test_truncated_token_counts_match_reference_tokenizer(spark, counter, library):
    texts = [*EDGE_CASE_TEXTS, prose(5, 100)]
    counts_df = with_token_counts(documents(spark, texts), counter)
    _, truncated_texts, counts, prefix_tables = zip(
        *rows(
            truncate_to_budget(counts_df, 7),
            "doc_id",
            "text",
            "n_tokens",
            "prefix_table",
        )
    )
    assert (
        list(counts) == reference_token_counts(library, truncated_texts)
        and max(counts) == 7
    )
    assert truncated_texts[0] is None and all(
        map(str.startswith, texts[1:], truncated_texts[1:])
    )
    assert list(map(len, prefix_tables[1:])) == list(map(len, truncated_texts[1:]))
    assert rows(truncate_to_budget(counts_df, F.lit(None))) == rows(counts_df)
    single_pass_df = with_token_counts(documents(spark, texts), counter, budget=7)
    assert rows(single_pass_df, "doc_id", "chars_within_budget") == list(
        enumerate(map(len, prefix_tables))
    )


def test_handles_edge_cases_long_texts_duplicates_and_column_collisions(
    spark, counter, library
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(2, 60_000)]
    docs = documents(spark, texts, ids=[None] * len(texts)).withColumns(
        {"counted": F.lit(1), "n_tokens": F.lit("x")}
    )
    counts_df = with_token_counts(docs, counter)
    assert counts_df.columns == [*docs.columns, "prefix_table"]
    assert rows(counts_df, "counted", "n_tokens") == [
        (1, count) for count in sorted(reference_token_counts(library, texts))
    ]
    assert with_token_counts(documents(spark, []), counter).count() == 0


def test_counts_supplied_documents_exactly_without_shuffle(spark, supplied_data):
    ids, texts = zip(
        *rows(
            queries.read_corpus_table(spark, supplied_data, "documents"),
            "doc_id",
            "text",
        )
    )
    expected_counts = reference_token_counts(
        Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"),
        texts,
    )
    counts_df = queries.token_counts(spark, supplied_data)
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(ids, texts, expected_counts)
    ]
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    assert "Exchange" not in get_final_plan(counts_df)


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, path, change):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(Path(path).read_bytes()) | change)
    )
    with pytest.raises(ValueError, match="tokenizer"):
        PrefixCounter(str(tmp_path / "other.json"))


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
