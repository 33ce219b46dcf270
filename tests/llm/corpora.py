"""Small test corpora. All texts, insults, identifiers and credentials generated here are synthetic."""

import random
import re
import string

import xxhash

from textgate.llm.blocks import GOLDEN_RATIO_64
from textgate.sources.tables import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = "ka lo mi ren tu vas dé or ping sha bel nu ços tra wi em".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Ünï ÇODE 😀 a b c \x00 \x1c",
    "x" * 300 + " y",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return text.translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, count):
    """Generate ``count`` synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count))
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def junk(seed, count):
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = split_words(prose(seed, count))
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[: count // 5] for _ in range(5)),
    ][seed % 4]


def documents(spark, texts, *, ids=None, langs=None, sources=None):
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
    )
    lengths = [text and len(text) or 0 for text in texts]
    return create_local_df(
        spark, list(zip(*columns, lengths)), DOCUMENTS_SCHEMA
    ).repartition(3)


def labels(spark, values):
    return create_local_df(spark, list(enumerate(values)), "doc_id bigint, label int")


def make_quality_examples(first_seed, count):
    """Return texts and their quality labels, with every fifth text low quality."""
    quality_labels = [
        int(seed % 5 > 0) for seed in range(first_seed, first_seed + count)
    ]
    return [
        (prose if label else junk)(seed, 40 + seed % 150)
        for seed, label in enumerate(quality_labels, first_seed)
    ], quality_labels


def reference_splitmix64(value):
    """Apply the SplitMix64 finalizer using plain Python integers."""
    value %= 2**64
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)]:
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def reference_word_hash(word):
    """Hash a single word without vectorization."""
    encoded = word.encode()
    if len(encoded) > 32:
        return xxhash.xxh3_64_intdigest(encoded)
    hash_value = len(encoded) * int(GOLDEN_RATIO_64)
    for start in range(0, len(encoded), 8):
        hash_value = reference_splitmix64(
            hash_value ^ int.from_bytes(encoded[start : start + 8], "little")
        )
    return hash_value
