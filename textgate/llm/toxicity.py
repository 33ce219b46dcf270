"""A convolutional toxicity classifier (Kim, 2014), trained on the executors and applied in Arrow batches.

Words are hashed into buckets that map to embeddings. Filters of several widths are convolved over the whole text,
max-pooled and fed to a logistic output layer. The score depends only on the text. The language only selects the
threshold above which a score is flagged.

Insults have many inflected forms, each too rare to learn. The first few bytes of each word are therefore also hashed
as stems, and a word uses a stem's embedding when that stem is more predictive of the label than the word itself.

Training does not sample the labelled documents. Spark counts the words, and the network is fitted by iterative
parameter mixing (McDonald, Hall and Mann, 2010): in each epoch, every shard of the examples trains a copy of the
network, and the copies are averaged.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.arrays import typed_literal
from textgate.llm import training
from textgate.llm.blocks import (
    TextBlock,
    make_block_udf,
    counts_to_offsets,
    eight_byte_windows,
    iter_blocks,
    run_start_mask,
    scramble,
)
from textgate.llm.frames import stage
from textgate.llm.shingles import shingle_sets
from textgate.operators.deletion_vectors import (
    DeletionVectors,
    row_address,
    union_portions,
)
from textgate.storage.scratch import materialize

# With max pooling, a single hash collision with an insult can decide a text's score, so the hash space is large. Only
# buckets that occur in at least _MIN_EXAMPLES training texts have a stored embedding; the others are zero.
BUCKET_BITS = 26
_MIN_EXAMPLES = 2

# Stem lengths in bytes, and the sentinel bucket used when a word is no longer than the stem.
_STEM_BYTES = (4, 5, 6, 7)
_NO_STEM = -1

# Minimum posterior probability for a bucket's association with the label to count as real rather than noise.
_MIN_BELIEF = 0.1

# Lookup table of ASCII word separators. It includes punctuation so that adjacent punctuation cannot mask a word.
_SEPARATES = np.isin(
    np.arange(256), list((string.whitespace + string.punctuation).encode())
)

# Final embeddings and filters are quantized to multiples of this, so their sums are exact in any BLAS summation order.
_GRID = 1 / 256

# Maximum number of windows whose filter responses are held in memory at once.
_WINDOWS_AT_ONCE = 1 << 13

# Target shard size in examples. Shards get fewer examples if their text would exceed the byte limit.
SHARD_EXAMPLES = 3200
_SHARD_BYTES = 24 << 20

# Per-shard weight deltas are summed as integer multiples of this, so the result does not depend on their order.
_CHANGE_UNIT = 2.0**-16

# For threshold calibration, examples are grouped by their score rounded to this many decimals.
_SCORE_DECIMALS = 4

_SKETCH = 16
_BATCH = 32
_EPOCH_STEPS = 100
_ADAM_RATE = 0.01
_EMBEDDING_RATE = 0.05
_WEIGHT_DECAY = 1e-3

# Number of examples of each label that a language needs for its threshold to be reliable without shrinkage.
MIN_CALIBRATION = 10


@dataclass(frozen=True)
class ConvNet:
    """Network weights. Row 0 of ``embeddings`` is zero. ``filters`` is (tap, filter, dimension), with zero padding."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def peaks(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled response to a text, and the token ids in the window that produced it."""
        num_taps, num_filters, _ = self.filters.shape
        padding = np.zeros(num_taps, token_ids.dtype)
        token_ids = np.concatenate([padding, token_ids, padding])
        pooled = np.zeros(num_filters, np.float32)
        positions = np.zeros(num_filters, np.int64)
        for start in range(0, len(token_ids) - num_taps, _WINDOWS_AT_ONCE):
            embedded = self.embeddings.take(
                token_ids[start : start + _WINDOWS_AT_ONCE + num_taps - 1], axis=0
            )
            num_windows = len(embedded) - num_taps + 1
            responses = self.filters[0] @ embedded[:num_windows].T
            for tap in range(1, num_taps):
                responses += self.filters[tap] @ embedded[tap : tap + num_windows].T
            chunk_argmax = responses.argmax(axis=1)
            chunk_max = responses[np.arange(num_filters), chunk_argmax]
            pooled, positions = np.maximum(pooled, chunk_max), np.where(
                chunk_max > pooled, start + chunk_argmax, positions
            )
        return pooled, token_ids[positions + np.arange(num_taps)[:, None]]

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the biases and ReLU to the pooled responses, and append a column of ones for the intercept."""
        return np.column_stack(
            [np.maximum(pooled + self.biases, 0), np.ones(len(pooled))]
        )

    def margins(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-odds that each text is toxic."""
        pooled = np.array([self.peaks(token_ids)[0] for token_ids in texts]).reshape(
            len(texts), len(self.biases)
        )
        return (self.activations(pooled) * self.output).sum(axis=1)

    def as_matrix(self) -> np.ndarray:
        """Copy all weights into one zero-padded matrix with a column per embedding dimension."""
        parts = [weights.ravel() for weights in vars(self).values()]
        width = self.embeddings.shape[1]
        return np.concatenate(
            [*parts, np.zeros(-sum(map(len, parts)) % width)], dtype=np.float32
        ).reshape(-1, width)

    def with_matrix(self, matrix: np.ndarray) -> "ConvNet":
        """Return a network of the same shape whose weights are views of ``matrix``."""
        params = vars(self).values()
        parts = np.split(
            matrix.ravel(), np.cumsum([weights.size for weights in params])
        )
        return ConvNet(
            *(part.reshape(weights.shape) for part, weights in zip(parts, params))
        )


@dataclass(frozen=True)
class Vocabulary:
    """Maps hash buckets to token ids, which index the embedding rows starting at 1.

    ``buckets`` holds a sorted array for whole words and one for each stem length. ``evidence`` is the shift in the
    log-odds of the training label when each token is present.
    """

    buckets: list[np.ndarray]
    evidence: np.ndarray

    def rows(self, words: np.ndarray, word_counts: np.ndarray) -> list[np.ndarray]:
        """Convert ``_word_buckets`` output to token ids per text, choosing each word's most predictive token."""
        token_ids = np.zeros(word_counts.sum(), np.int32)
        first_id = 1
        for word_buckets, vocab_buckets in zip(words, self.buckets):
            positions = np.searchsorted(vocab_buckets, word_buckets)
            matched = np.flatnonzero(
                np.append(vocab_buckets, 1 << BUCKET_BITS)[positions] == word_buckets
            )
            candidate_ids = positions[matched] + first_id
            is_better = np.abs(self.evidence[candidate_ids]) >= np.abs(
                self.evidence[token_ids[matched]]
            )
            token_ids[matched[is_better]] = candidate_ids[is_better]
            first_id += len(vocab_buckets)
        return np.split(token_ids, np.cumsum(word_counts))[:-1]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its vocabulary and decision thresholds."""

    network: ConvNet
    vocabulary: Vocabulary
    default_threshold: float
    thresholds: dict[str, float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return training.sigmoid(
            self.network.margins(self.vocabulary.rows(*_word_buckets(texts)))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    vocabulary_size: int = 1 << 19,
    dimensions: int = 16,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    steps: int = 500,
    drop_near_duplicates: bool = True,
    min_calibration: int = 1,
    shrinkage: float = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of all labelled documents. Only weights and counts are collected to the driver.

    ``docs`` must have a ``lang`` column, and ``labels`` is ``(doc_id, label)`` with 1 for toxic. A held-out validation
    set selects the best epoch and, for each language, the threshold with the best F1. If there are no examples, every
    text gets probability 0.5 and none is flagged.

    Each shard runs ``steps`` steps in epochs of 100, or more if an epoch would otherwise skip an example. The network
    has up to ``vocabulary_size`` embeddings. If more words and stems recur, they are ranked by predictive strength and
    then by frequency, using counts over all training examples.

    With ``drop_near_duplicates``, near-duplicates of earlier examples with the same label are excluded.
    ``min_calibration`` and ``shrinkage`` are passed to ``calibrate_thresholds``.
    """
    examples = stage(
        training.get_labelled_examples(docs, labels, "lang"), "training-examples"
    )
    train_df, validation_df = _train_validation_split(examples, drop_near_duplicates)
    num_examples, num_toxic, total_bytes = train_df.selectExpr(
        "count(*)", "count_if(label = 1)", "sum(octet_length(text))"
    ).first()
    prior = math.log((num_toxic + 1) / (num_examples - num_toxic + 1))
    vocabulary = _learn_vocabulary(train_df, prior, vocabulary_size)
    encode = make_block_udf(
        lambda texts: _to_list_array(vocabulary.rows(*_word_buckets(texts)), np.int32),
        "array<int>",
    )
    train_df, validation_df = (
        df.withColumn("words", encode("text")).drop("text")
        for df in (train_df, validation_df)
    )
    validation_df = stage(validation_df, "checking-examples")

    filter_mask = (
        np.arange(max(widths))[:, None, None]
        < np.repeat(widths, filters_per_width)[:, None]
    )
    network = _init_network(
        vocabulary.evidence, filter_mask, dimensions, prior, np.random.default_rng(seed)
    )
    if not num_examples:
        return ToxicityModel(_snapshot(network), vocabulary, 0.5, {})
    shards = _shards(
        train_df,
        math.ceil(
            max(num_examples / SHARD_EXAMPLES, (total_bytes or 0) / _SHARD_BYTES)
        ),
    )
    network = _train(network, filter_mask, shards, validation_df, steps, seed)
    return ToxicityModel(
        network,
        vocabulary,
        *_calibrate_on_validation(network, validation_df, min_calibration, shrinkage),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the ``threshold`` for the row's ``lang``, and ``flagged``, in one scan with no shuffle.

    Rows are scored independently on their full text, so duplicate rows get the same result and ids may be null. A null
    text is treated as empty and scores like a text with no known words. A null or uncalibrated language falls back to
    the global threshold. Scores above the threshold are flagged. Existing columns with these three names are replaced,
    and empty input gives empty output.
    """
    score = make_block_udf(
        lambda texts: pa.array(model.probabilities(texts)), "double"
    )("text")
    language_threshold = F.try_element_at(
        typed_literal(model.thresholds, "map<string,double>"), F.col("lang")
    )
    scored_df = docs.withColumns(
        {
            "score": score,
            "threshold": F.coalesce(language_threshold, F.lit(model.default_threshold)),
        }
    )
    return scored_df.withColumn("flagged", F.col("score") > F.col("threshold"))


def calibrate_thresholds(
    scores: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
    min_calibration: int = MIN_CALIBRATION,
    shrinkage: float = 0,
    counts: np.ndarray | None = None,
) -> tuple[float, dict]:
    """Return the best-F1 threshold overall, and for each language with ``min_calibration`` examples of each label.

    A language's threshold is shrunk towards the global one: halfway if its minority class has ``shrinkage`` examples.
    ``counts``, if given, is the number of examples that each entry represents.
    """
    counts = np.ones(len(scores), np.int64) if counts is None else counts
    global_threshold = _find_best_threshold(scores, labels, counts)
    thresholds = {}
    for language in sorted(set(languages) - {None}):
        mask = languages == language
        if (
            minority_count := int(
                np.bincount(labels[mask], counts[mask], minlength=2).min()
            )
        ) >= max(min_calibration, 1):
            weight = minority_count / (minority_count + shrinkage)
            thresholds[language] = (
                weight * _find_best_threshold(scores[mask], labels[mask], counts[mask])
                + (1 - weight) * global_threshold
            )
    return global_threshold, thresholds


def gradients(
    network: ConvNet, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[ConvNet, np.ndarray]:
    """Return the gradient of the mean log loss, and the token ids by which to sum its sparse ``embeddings`` terms."""
    pooled, token_ids = map(np.array, zip(*map(network.peaks, texts)))
    activations = network.activations(pooled)
    errors = (training.sigmoid(activations @ network.output) - labels) / len(labels)
    pooled_grad = errors[:, None] * network.output[:-1] * (activations[:, :-1] > 0)
    gradient = ConvNet(
        embeddings=(pooled_grad[:, None, :, None] * network.filters)[token_ids > 0],
        filters=np.einsum("bf,btfd->tfd", pooled_grad, network.embeddings[token_ids]),
        biases=pooled_grad.sum(axis=0),
        output=errors @ activations,
    )
    return gradient, token_ids[token_ids > 0]


def _train_validation_split(
    examples: DataFrame, drop_near_duplicates: bool
) -> tuple[DataFrame, DataFrame]:
    """Split staged ``examples`` into training and validation sets, stratified by label, without shuffling any text."""
    addressed_df = examples.select(
        row_address(examples).alias("address"), "draw", "label", "text"
    )
    addressed_df = (
        _drop_near_duplicates(addressed_df) if drop_near_duplicates else addressed_df
    )
    partition_key = F.pmod("draw", F.lit(examples.count() // SHARD_EXAMPLES + 1))
    is_validation = (
        F.row_number().over(Window.partitionBy("label", partition_key).orderBy("draw"))
        % training.CALIBRATION_STRIDE
        == 0
    )
    splits_df = stage(
        addressed_df.select("address.*", is_validation.alias("aside")), "example-roles"
    )
    return tuple(
        union_portions(DeletionVectors(splits_df.filter(condition)).marked(examples))
        for condition in ("NOT aside", "aside")
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples with the same label, using bottom-k MinHash sketches of word trigrams.

    Duplicates of a mislabelled text would make its rare words look toxic in both training and validation.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, 3)
        return _to_list_array(
            [
                shingles[:_SKETCH]
                for shingles in np.split(sets.shingles, sets.bounds[1:])[:-1]
            ],
            np.int64,
        )

    sketch = make_block_udf(compute_sketches, "array<bigint>")("text")
    sketches_df = stage(
        examples.withColumn("sketch", sketch).drop("text"), "example-sketches"
    )
    shingles_df = sketches_df.select(
        "draw", "label", F.explode("sketch").alias("shingle")
    )
    new_shingle_counts = (
        shingles_df.groupBy("label", "shingle")
        .agg(F.min("draw").alias("draw"))
        .groupBy("draw")
        .count()
    )
    return sketches_df.join(new_shingle_counts, "draw", "left").filter(
        2 * F.zeroifnull("count") >= F.size("sketch")
    )


def _to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.Array:
    offsets = counts_to_offsets(np.array([len(array) for array in arrays])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.zeros(0, dtype), *arrays])
    )


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words' hash buckets (a row for whole words, one per stem length) and per-text word counts."""
    block = TextBlock(pc.utf8_lower(texts))
    words = block.runs(~_SEPARATES.take(block.data))
    prefixes = eight_byte_windows(block.raw)[words.starts]
    lengths = words.ends - words.starts
    hashes = [
        block.hashes(words),
        *(scramble(prefixes << np.uint64(64 - 8 * size)) for size in _STEM_BYTES),
    ]
    buckets = (np.array(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    buckets[1:][lengths <= np.array(_STEM_BYTES)[:, None]] = _NO_STEM
    return buckets, words.counts()


def _learn_vocabulary(examples: DataFrame, prior: float, size: int) -> Vocabulary:
    """Build a vocabulary of the words that recur in ``examples`` and the stems that are predictive of the label."""
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_bucket_frequencies, "key bigint, seen bigint, toxic bigint"
    )
    total_counts = partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    frequent_df = stage(
        total_counts.filter(F.col("seen") >= _MIN_EXAMPLES), "word-counts"
    )
    frequent_df = frequent_df.withColumn("view", F.shiftright("key", BUCKET_BITS))
    scored_df = frequent_df.join(
        F.broadcast(frequent_df.groupBy("view").count()), "view"
    )
    scored_df = scored_df.withColumn(
        "evidence",
        _log_odds_shift(F.col("seen"), F.col("toxic"), F.col("count"), prior),
    )
    ranked_df = scored_df.filter("evidence != 0 OR view = 0").orderBy(
        F.abs("evidence").desc(), F.desc("seen"), "key"
    )
    keys, evidence = map(
        np.array,
        ranked_df.limit(size)
        .select("key", "evidence")
        .toArrow()
        .sort_by("key")
        .columns,
    )
    views, buckets = np.divmod(keys, 1 << BUCKET_BITS)
    buckets_by_view = [
        buckets[views == view].astype(np.int32) for view in range(1 + len(_STEM_BYTES))
    ]
    return Vocabulary(buckets_by_view, np.append(0.0, evidence))


def _count_bucket_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic document frequencies per batch, keyed by view (a row of ``_word_buckets``) and bucket."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        occurrences = []
        offset = 0
        for words, word_counts in map(_word_buckets, iter_blocks(batch["text"])):
            doc_indices = offset + np.repeat(np.arange(len(word_counts)), word_counts)
            for view, buckets in enumerate(words):
                pairs = np.sort(
                    (doc_indices << 32 | view << BUCKET_BITS | buckets)[
                        buckets != _NO_STEM
                    ]
                )
                pairs = pairs[run_start_mask(pairs)]
                occurrences.append((2 * pairs + labels[pairs >> 32]).astype(np.int32))
            offset += len(word_counts)
        labelled_keys, doc_counts = np.unique(
            np.concatenate(occurrences), return_counts=True
        )
        yield pa.record_batch(
            {
                "key": labelled_keys.astype(np.int64) // 2,
                "seen": doc_counts,
                "toxic": doc_counts * (labelled_keys % 2),
            }
        )


def _log_odds_shift(
    seen: Column, toxic: Column, num_candidates: Column, prior: float
) -> Column:
    """Return the log-odds shift of a bucket found in ``seen`` examples, ``toxic`` of them toxic, discounted for chance."""
    base_rate = float(training.sigmoid(prior))
    rate = (toxic + base_rate) / (seen + 1)
    log_likelihood_ratio = toxic * F.log(rate / base_rate) + (seen - toxic) * F.log(
        (1 - rate) / (1 - base_rate)
    )
    posterior = 1 / (1 + (num_candidates + 1) * F.exp(-log_likelihood_ratio))
    return F.when(
        posterior >= _MIN_BELIEF, posterior * (F.log(rate / (1 - rate)) - prior)
    ).otherwise(0.0)


def _init_network(
    evidence: np.ndarray,
    filter_mask: np.ndarray,
    dimensions: int,
    prior: float,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize weights randomly, except for the first embedding dimension, which is set from each token's evidence.

    Gradients reach only the words selected by max pooling, so a purely random start misses rare insults in long texts.
    """
    num_taps, num_filters, _ = filter_mask.shape
    embeddings = rng.normal(0, 0.02, (len(evidence), dimensions))
    embeddings[:, 0], embeddings[0] = evidence / 4, 0
    filters = rng.normal(0, 0.2, (num_taps, num_filters, dimensions)) * filter_mask
    filters[..., 0] = np.abs(filters[..., 0])
    output = np.append(np.full(num_filters, 0.1), prior)
    return ConvNet(
        embeddings.astype(np.float32),
        filters.astype(np.float32),
        np.zeros(num_filters),
        output,
    )


def _train(
    network: ConvNet,
    filter_mask: np.ndarray,
    shards: DataFrame,
    validation_df: DataFrame,
    steps: int,
    seed: int,
) -> ConvNet:
    """Train ``network`` on ``shards`` and return the snapshot from the epoch with the lowest validation loss."""
    sc = shards.sparkSession.sparkContext
    best_network = _snapshot(network)
    best_loss = np.inf
    broadcast_network = sc.broadcast(network)
    for start_step in range(0, steps, _EPOCH_STEPS):
        network = _run_epoch(
            broadcast_network,
            filter_mask,
            shards,
            min(_EPOCH_STEPS, steps - start_step),
            (seed, start_step),
        )
        broadcast_network.destroy()
        broadcast_network = sc.broadcast(network)
        margin = F.col("margin")
        losses = (
            F.greatest(margin, F.lit(0))
            + F.log1p(F.exp(-F.abs(margin)))
            - F.col("label") * margin
        )
        # Sum as decimals so that the result does not depend on aggregation order.
        loss = float(
            _with_margins(validation_df, broadcast_network)
            .agg(F.sum(losses.cast("decimal(28, 9)")))
            .first()[0]
            or 0
        )
        if loss <= best_loss:
            best_network, best_loss = _snapshot(network), loss
    broadcast_network.destroy()
    return best_network


def _shards(examples: DataFrame, count: int) -> DataFrame:
    """Return one row per ``shard`` with its examples ``packed`` in ``draw`` order, regardless of input partitioning."""

    def serialize_shard(group: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        sorted_examples = group.sort_by("draw").select(["label", "words"])
        with pa.ipc.new_stream(
            sink,
            sorted_examples.schema,
            options=pa.ipc.IpcWriteOptions(compression="zstd"),
        ) as writer:
            writer.write_table(sorted_examples)
        return pa.table(
            {"shard": group["shard"][:1], "packed": [sink.getvalue().to_pybytes()]}
        )

    sharded_df = examples.select(
        F.pmod("draw", F.lit(count)).alias("shard"), "draw", "label", "words"
    )
    groups = sharded_df.repartition(count, "shard").groupBy("shard")
    return materialize(
        groups.applyInArrow(serialize_shard, "shard bigint, packed binary")
    )


def _run_epoch(
    broadcast_network: Broadcast,
    filter_mask: np.ndarray,
    shards: DataFrame,
    steps: int,
    seed: tuple[int, ...],
) -> ConvNet:
    """Train a copy of the network on each shard and return their average. Only changed weight rows are transferred."""
    averaged_weights = broadcast_network.value.as_matrix()
    delta_cols = [f"change_{column}" for column in range(averaged_weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(batch["shard"].to_pylist(), batch["packed"]):
                examples = pa.ipc.open_stream(packed.as_buffer()).read_all()
                weights = broadcast_network.value.as_matrix()
                rng = np.random.default_rng([*seed, shard])
                _train_on_shard(
                    broadcast_network.value.with_matrix(weights),
                    filter_mask,
                    examples,
                    steps,
                    rng,
                )
                weights -= broadcast_network.value.as_matrix()
                weights /= _CHANGE_UNIT
                changed_rows = np.flatnonzero(np.rint(weights, out=weights).any(axis=1))
                yield pa.record_batch(
                    [changed_rows, *weights[changed_rows].T.astype(np.int64, "C")],
                    ["row", *delta_cols],
                )

    deltas_df = shards.mapInArrow(
        train_partition, ", ".join(f"{name} bigint" for name in ["row", *delta_cols])
    )
    changed_rows, *delta_sums = map(
        np.array, deltas_df.groupBy("row").sum(*delta_cols).toArrow().columns
    )
    averaged_weights[changed_rows] += np.column_stack(delta_sums) * (
        _CHANGE_UNIT / shards.count()
    )
    return broadcast_network.value.with_matrix(averaged_weights)


def _train_on_shard(
    network: ConvNet,
    filter_mask: np.ndarray,
    examples: pa.Table,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train ``network`` in place for at least ``steps`` steps and at least one full pass over ``examples``.

    Embeddings use plain SGD, which updates a rare word too little to memorize a wrong label. The other weights use
    Adam.
    """
    texts = examples["words"].to_numpy()
    labels = examples["label"].to_numpy()
    steps = max(steps, math.ceil(len(labels) / _BATCH))
    order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(0, steps * _BATCH, len(labels))]
    )
    dense_params = (network.filters, network.biases, network.output)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in dense_params] for _ in range(2)
    )
    for step, batch in enumerate(order[: steps * _BATCH].reshape(steps, _BATCH), 1):
        gradient, token_ids = gradients(network, texts[batch], labels[batch])
        np.subtract.at(
            network.embeddings,
            token_ids,
            (_EMBEDDING_RATE * gradient.embeddings).astype(np.float32),
        )
        dense_grads = (
            gradient.filters * filter_mask + _WEIGHT_DECAY * network.filters,
            gradient.biases,
            gradient.output,
        )
        for weights, grad, first_moment, second_moment in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= (
                _ADAM_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )


def _with_margins(examples: DataFrame, broadcast_network: Broadcast) -> DataFrame:
    """Return ``(label, lang, margin)`` for encoded ``examples``, scored with a quantized snapshot of the network."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = _snapshot(broadcast_network.value)
        for batch in batches:
            margins = network.margins(batch["words"].to_numpy(zero_copy_only=False))
            yield pa.record_batch(
                {"label": batch["label"], "lang": batch["lang"], "margin": margins}
            )

    inputs = examples.select("label", F.col("lang").cast("string"), "words")
    return inputs.mapInArrow(score_partition, "label int, lang string, margin double")


def _calibrate_on_validation(
    network: ConvNet, validation_df: DataFrame, min_calibration: int, shrinkage: float
) -> tuple[float, dict]:
    """Run ``calibrate_thresholds`` on the full validation set, aggregated to counts by score, label and language."""
    broadcast_network = validation_df.sparkSession.sparkContext.broadcast(network)
    score = F.round(1 / (1 + F.exp(-F.col("margin"))), _SCORE_DECIMALS)
    histogram = (
        _with_margins(validation_df, broadcast_network)
        .groupBy(score, "label", "lang")
        .count()
        .toArrow()
    )
    broadcast_network.destroy()
    scores, labels, languages, counts = (
        column.to_numpy() for column in histogram.columns
    )
    return calibrate_thresholds(
        scores, labels, languages, min_calibration, shrinkage, counts
    )


def _snapshot(network: ConvNet) -> ConvNet:
    embeddings, filters = (
        np.round(weights / _GRID) * _GRID
        for weights in (network.embeddings, network.filters)
    )
    return ConvNet(embeddings, filters, network.biases.copy(), network.output.copy())


def _find_best_threshold(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> float:
    """Return the midpoint between adjacent scores that maximizes F1, or 0.5 if all scores tie or none is positive."""
    order = np.argsort(-scores, kind="stable")
    scores = scores[order]
    predicted_positives = np.cumsum(counts[order])
    true_positives = np.cumsum((labels * counts)[order])
    cutoffs = np.flatnonzero(scores[:-1] > scores[1:])
    if not len(cutoffs) or not true_positives[-1]:
        return 0.5
    best_cutoff = cutoffs[
        np.argmax(
            true_positives[cutoffs]
            / (predicted_positives[cutoffs] + true_positives[-1])
        )
    ]
    return float(scores[best_cutoff] + scores[best_cutoff + 1]) / 2
