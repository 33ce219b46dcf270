"""Quality filtering with fixed length and repetition thresholds and a calibrated logistic regression on hashed n-grams.

Features are the relative frequencies of word unigrams, word bigrams and character trigrams, hashed into a single
vector. Platt scaling on a held-out calibration set converts the margin to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.llm import training
from textgate.llm.blocks import (
    TextBlock,
    make_block_udf,
    iter_blocks,
    to_struct_array,
    window_hashes,
)
from textgate.llm.frames import unique_column_name
from textgate.llm.text_counts import compute_text_counts

BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Added to the denominator of each n-gram frequency so that very short texts provide only weak evidence.
_SMOOTHING = 10

# All bigrams of two identical words share one bucket, so repetition detection generalizes to unseen words.
_DOUBLED_WORD_BUCKET = 0

# Approximate ratio of character trigrams to words, used to put both feature types on a similar scale.
_CHARACTERS_PER_WORD = 6


@dataclass(frozen=True)
class NgramModel:
    """Linear quality classifier whose calibrated log-odds are ``intercept`` plus the weighted n-gram frequencies."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        margins = np.full(block.size, self.intercept)
        for buckets, text_ids, scale in _extract_ngrams(block):
            margins += np.bincount(text_ids, self.weights[buckets], block.size) * scale
        return training.sigmoid(margins)


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    ridge: float = 0.01,
) -> NgramModel:
    """Fit the model on up to ``max_rows`` untruncated labeled documents, totaling at most ``max_bytes`` of text.

    ``labels`` has columns ``(doc_id, label)``, where 1 means good quality. With no training examples, the model
    predicts 0.5 for every text.
    """
    sample = training.collect_texts(
        training.sample_labelled_examples(docs, labels, max_rows), max_bytes
    )
    targets = sample["label"].to_numpy()
    rows, buckets, values = _sparse_features(sample["text"].combine_chunks())
    is_holdout = training.calibration_mask(targets)
    prior = training.prior_log_odds(targets)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, params[buckets] * values, len(targets))
            + params[-1]
            + prior
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = compute_margins(params)
        residuals = np.where(is_holdout, 0, training.sigmoid(margins) - targets)
        gradient = np.append(
            np.bincount(buckets, residuals[rows] * values, NUM_BUCKETS), residuals.sum()
        )
        return (
            training.log_loss(margins[~is_holdout], targets[~is_holdout])
            + ridge * params @ params / 2,
            gradient + ridge * params,
        )

    params = training.minimize(objective, np.zeros(NUM_BUCKETS + 1), steps=40)
    slope, offset = platt_scaling(
        compute_margins(params)[is_holdout], targets[is_holdout]
    )
    return NgramModel(
        (slope * params[:-1]).astype(np.float32),
        float(slope * (params[-1] + prior) + offset),
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and offset that map ``margins`` to log-odds (Platt, 1999), weakly regularized toward the identity."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    identity_params = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        delta = params - identity_params
        gradient = features.T @ (training.sigmoid(logits) - targets) + delta
        return training.log_loss(logits, targets) + delta @ delta / 2, gradient

    return training.minimize(objective, identity_params, steps=50)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and ``probability`` columns in a single scan with no shuffle.

    ``base_failed`` is true if a document has fewer than ``min_words`` words or over ``max_repeat_percent`` percent
    repeated words. ``kept`` is true if it passes both checks and its quality probability is at least ``min_probability``.

    Rows are scored independently on their full text, so duplicates get identical results and IDs may be null. Null text
    is treated as empty, with counts of 0. Existing output columns are overwritten. Empty input produces empty output.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        block = TextBlock(texts)
        counts = compute_text_counts(block)
        return to_struct_array(
            {name: counts[name] for name in REPORTED_COUNTS}
            | {"probability": model.probabilities(block)}
        )

    schema = (
        ", ".join(f"{name} bigint" for name in REPORTED_COUNTS) + ", probability double"
    )
    temp_col = unique_column_name(docs, "measured")
    metrics = F.col(temp_col)
    is_repetitive = 100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    base_failed = (metrics.n_words < min_words) | is_repetitive
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.probability >= min_probability),
        "probability": metrics.probability,
    }
    metrics_df = docs.withColumn(
        temp_col, make_block_udf(compute_metrics, schema)("text")
    )
    return metrics_df.withColumns(
        {name: metrics[name] for name in REPORTED_COUNTS} | result_columns
    ).drop(temp_col)


def _extract_ngrams(
    block: TextBlock,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the bucket and text index of every occurrence, and each text's normalization factor."""
    words = block.words()
    hashes = block.hashes(words)
    text_ids = words.owners()
    word_scale = 1 / (words.counts() + _SMOOTHING)
    yield _hash_to_bucket(hashes), text_ids, word_scale

    bigrams, starts = window_hashes(hashes, text_ids, 2)
    yield np.where(
        hashes[starts] == hashes[starts + 1],
        _DOUBLED_WORD_BUCKET,
        _hash_to_bucket(bigrams),
    ), text_ids[starts], word_scale

    code_points = np.frombuffer(block.raw.decode().encode("utf-32-le"), np.uint32)
    lengths = block.code_point_offsets(block.bounds[1:] - 1) + 1
    text_ids = np.repeat(np.arange(block.size), lengths)
    trigrams, starts = window_hashes(code_points.astype(np.uint64), text_ids, 3)
    yield _hash_to_bucket(trigrams), text_ids[starts], 1 / (
        lengths / _CHARACTERS_PER_WORD + _SMOOTHING
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _sparse_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Build the sparse feature matrix in COO format, as ``(rows, columns, values)``."""
    entries, row_offset = [], 0
    for block in map(TextBlock, iter_blocks(texts)):
        for buckets, text_ids, scale in _extract_ngrams(block):
            flat_indices, counts = np.unique(
                text_ids << BUCKET_BITS | buckets, return_counts=True
            )
            rows, columns = (
                indices.astype(np.int32)
                for indices in np.divmod(flat_indices, NUM_BUCKETS)
            )
            entries.append(
                (rows + row_offset, columns, (counts * scale[rows]).astype(np.float32))
            )
        row_offset += block.size
    return tuple(map(np.concatenate, zip(*entries)))
