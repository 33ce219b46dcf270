"""Training example selection, bounded sampling and logistic regression helpers shared by the classifiers.

Labels are ``(doc_id, label)`` rows with a label of 0 or 1. Invalid or null labels, null ids, ids with conflicting
labels and ids with no matching document are ignored. Documents that share an id are deduplicated to one example,
keeping the text that sorts first.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.llm.frames import stage
from textgate.operators.bloom import BloomFilter
from textgate.operators.deletion_vectors import (
    DeletionVectors,
    is_addressable,
    row_address,
    union_portions,
)
from textgate.sources.tables import create_local_df

# Every Nth example is held out of training for calibration.
CALIBRATION_STRIDE = 5


def get_labelled_examples(
    docs: DataFrame, labels: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``(draw, label, text, *extra_cols)`` for every labelled document, pruning nearly all others at the scan.

    Labels are joined to row addresses, which are then used to filter the scan. Only texts with a duplicate id, or an
    id formatted differently from its label's, are shuffled.
    """
    valid_labels = stage(_get_consistent_labels(labels), "labelled-ids")
    id_filter = BloomFilter(
        valid_labels,
        F.xxhash64(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType)),
        valid_labels.count(),
    )
    docs = docs.select("doc_id", "text", *extra_cols)
    docs = (
        docs if is_addressable(docs) else stage(id_filter.sift(docs), "labelled-texts")
    )

    id_hash = F.xxhash64(
        F.col("doc_id").try_cast(valid_labels.schema["doc_id"].dataType)
    )
    by_id = id_filter.sift(
        docs.select("doc_id", row_address(docs).alias("address"))
    ).groupBy("doc_id")
    addresses = by_id.agg(
        F.count("*").alias("copies"),
        *(F.min(f"address.{key}").alias(key) for key in ("file", "row")),
    )
    # A label's id can be formatted differently from its document's, e.g. "07" for 7. Only a join gives its draw then.
    is_direct_match = (F.col("copies") == 1) & (F.col("draw") == id_hash)
    addresses = stage(
        addresses.join(valid_labels, "doc_id").withColumn("is_plain", is_direct_match),
        "labelled-places",
    )

    direct_df = _with_labels(docs, addresses.filter("is_plain")).select(
        id_hash.alias("draw"), "label", "text", *extra_cols
    )
    remaining_labels = addresses.filter("NOT is_plain").select(
        "doc_id", "draw", "label"
    )
    joined_df = (
        BloomFilter(remaining_labels, F.xxhash64("doc_id"))
        .sift(docs)
        .join(remaining_labels, "doc_id")
    )
    return direct_df.unionByName(_deduplicate_by_id(joined_df, *extra_cols))


def _with_labels(docs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Select the rows of ``docs`` at ``addresses`` ``(file, row, label)`` and add their ``label``, in one scan."""
    selected_rows = DeletionVectors(addresses)
    positive_rows = DeletionVectors(addresses.filter("label = 1"))
    portions = (
        part
        for portion in selected_rows.marked(docs)
        for part in positive_rows.flagged(portion, "label")
    )
    return union_portions(portions).withColumn("label", F.col("label").cast("int"))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, *extra_cols: str
) -> DataFrame:
    """Return ``(draw, label, text, *extra_cols)`` for the ``max_rows`` labelled documents with the lowest ``draw``.

    ``draw`` is a hash of the id. Sampling uses only ids, so only the sampled texts leave the scan stage.
    """
    matched_labels = stage(
        _get_consistent_labels(labels).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ),
        "labelled-ids",
    )
    # Hashes are uniform, so the lowest fall in a known range. Without this filter, every task would emit max_rows rows.
    fraction = 2 * (max_rows + 100) / max(matched_labels.count(), 1)
    sampled_labels = (
        matched_labels.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text", *extra_cols).join(
        F.broadcast(stage(sampled_labels, "training-ids")), "doc_id"
    )
    return _deduplicate_by_id(examples, *extra_cols)


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return label_ranges.filter("label = most").select(
        "doc_id", F.xxhash64("doc_id").alias("draw"), "label"
    )


def _deduplicate_by_id(examples: DataFrame, *extra_cols: str) -> DataFrame:
    # Including doc_id in the grouping keys reuses the label join's partitioning, so texts are not shuffled again.
    deduplicated_df = examples.groupBy("doc_id", "draw", "label").agg(
        F.min(F.struct("text", *extra_cols)).alias("example")
    )
    return deduplicated_df.select("draw", "label", "example.*")


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect untruncated examples in ``draw`` order, skipping any that would push the total text past ``max_bytes``."""
    sample = stage(sample, "training-sample")
    selected_draws = []
    for draw, num_bytes in sorted(
        sample.select("draw", F.coalesce(F.octet_length("text"), F.lit(0))).collect()
    ):
        if num_bytes <= max_bytes:
            selected_draws.append((draw,))
            max_bytes -= num_bytes
    selected_df = F.broadcast(
        create_local_df(sample.sparkSession, selected_draws, "draw bigint")
    )
    return sample.join(selected_df, "draw").toArrow().sort_by("draw")


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask of the examples held out for calibration, stratified by label."""
    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    return rank_in_class % CALIBRATION_STRIDE == 0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, targets: np.ndarray) -> float:
    """Return the summed cross-entropy of log-odds against target probabilities."""
    return float(np.sum(np.logaddexp(0, margins) - targets * margins))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log-odds of label 1, which is 0 if there are no examples."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking from ``point`` on a convex ``objective`` that returns its value and gradient."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            if -gradient @ step <= 1e-9 * max(value, 1):
                return point
            next_value, next_gradient = objective(point + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (grad_delta := next_gradient - gradient) > 0:
            history = [*history[-7:], (step, grad_delta)]
        point = point + step
        value = next_value
        gradient = next_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
