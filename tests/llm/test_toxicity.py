import random
import re
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    reference_word_hash,
    reference_splitmix64,
    prose,
)
from tests.support import rows
from textgate.llm import toxicity
from textgate.llm.toxicity import (
    BUCKET_BITS,
    ConvNet,
    calibrate_thresholds,
    fit_toxicity_model,
    gradients,
    with_toxicity,
)
from textgate.llm.training import log_loss

# Synthetic insults. The first gets a unique suffix each time it is used.
INSULTS = ["grubnik{ending}", "Snorvel!", "ZÜRGLE", "plonth,"]


def examples(start, count):
    texts = []
    toxic = [int(seed % 4 == 0) for seed in range(start, start + count)]
    for seed, label in enumerate(toxic, start):
        rng = random.Random(seed)
        words = prose(seed, 60).split(" ")
        if label:
            words.insert(
                rng.randrange(len(words)), rng.choice(INSULTS).format(ending=seed)
            )
        texts.append(" ".join(words))
    return texts, toxic


def make_random_network(rng):
    embeddings = rng.normal(size=(9, 4))
    embeddings[0] = 0
    return ConvNet(
        embeddings,
        rng.normal(size=(3, 5, 4)),
        rng.normal(size=5),
        rng.normal(size=6) / 10,
    )


def reference_score(model, text):
    """Score a text with a naive forward pass that loops over each word and convolution window."""
    network = model.network
    vocabulary = model.vocabulary
    token_ids = []
    vocab_keys = [
        (view, bucket)
        for view, buckets in enumerate(vocabulary.buckets)
        for bucket in buckets.tolist()
    ]
    row_by_key = {key: row for row, key in enumerate(vocab_keys, 1)}
    for word in re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", (text or "").lower()
    ):
        stems = [
            word.encode()[:size].rjust(8, b"\0")
            for size in range(4, 8)
            if size < len(word.encode())
        ]
        hashes = [
            reference_word_hash(word),
            *(reference_splitmix64(int.from_bytes(stem, "little")) for stem in stems),
        ]
        candidates = [
            row_by_key[key]
            for key in enumerate(h >> 64 - BUCKET_BITS for h in hashes)
            if key in row_by_key
        ]
        token_ids.append(
            max(
                reversed(candidates),
                key=lambda row: abs(vocabulary.evidence[row]),
                default=0,
            )
        )
    embedded = network.embeddings[[0, 0, 0, *token_ids, 0, 0]]
    activations = [
        np.einsum("td,tfd->f", embedded[i : i + 3], network.filters)
        for i in range(len(token_ids) + 3)
    ]
    margin = (
        np.maximum(np.max(activations, axis=0) + network.biases, 0)
        @ network.output[:-1]
        + network.output[-1]
    )
    return 1 / (1 + np.exp(-margin))


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic = examples(0, 400)
    noisy_labels = [label or int(i % 25 == 1) for i, label in enumerate(toxic)]
    return fit_toxicity_model(
        documents(spark, texts), labels(spark, noisy_labels), steps=200
    )


def test_classifies_unseen_texts_despite_label_noise(spark, model):
    texts, toxic = examples(1000, 200)
    scored = rows(
        with_toxicity(documents(spark, texts), model), "doc_id", "score", "flagged"
    )
    assert (
        [score >= 0.3 for _, score, _ in scored]
        == [flagged for *_, flagged in scored]
        == list(map(bool, toxic))
    )


def test_flags_single_insult_at_end_of_long_text(spark, model):
    text = prose(7, 120_000)
    scored_df = with_toxicity(documents(spark, [text, f"{text} (Zürgle)"]), model)
    assert rows(scored_df, "doc_id", "flagged") == [(0, False), (1, True)]


def test_language_affects_threshold_but_not_score(spark, model):
    docs = documents(spark, [prose(1, 30)] * 3, langs=["en", "xx", None])
    strict_model = replace(model, default_threshold=0.9, thresholds={"en": 0.0})
    scored = rows(
        with_toxicity(docs, strict_model), "doc_id", "threshold", "flagged", "score"
    )
    assert [row[1:3] for row in scored] == [(0.0, True), (0.9, False), (0.9, False)]
    assert len({row[3] for row in scored}) == 1


def test_calibrates_threshold_for_each_language_with_enough_examples():
    scores = np.array([0.1, 0.3] * 10 + [0.5, 0.9] * 10 + [0.1, 0.9] * 2)
    languages = np.array(["en"] * 20 + ["de"] * 20 + ["fr", "fr", None, None], object)
    _, thresholds = calibrate_thresholds(scores, np.array([0, 1] * 22), languages)
    assert thresholds == pytest.approx({"en": 0.2, "de": 0.7})


def test_thresholds_with_fewer_examples_shrink_more_towards_default():
    scores = np.array([0.4, 0.6] * 200 + [0.1, 0.3] * 20 + [0.1, 0.3] * 5 + [0.1])
    languages = np.array(["en"] * 400 + ["de"] * 40 + ["fr"] * 10 + ["es"], object)
    default, thresholds = calibrate_thresholds(
        scores, np.array([0, 1] * 225 + [0]), languages, 0, shrinkage=20
    )
    assert default == pytest.approx(0.5) and thresholds == pytest.approx(
        {"en": 0.5, "de": 0.35, "fr": 0.44}
    )


def test_scores_match_reference_implementation(spark, model):
    texts = [*examples(2000, 60)[0], *EDGE_CASE_TEXTS, prose(3, 9000) + " plonth"]
    scored = rows(with_toxicity(documents(spark, texts), model), "doc_id", "score")
    assert [score for _, score in scored] == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


def test_max_pooling_matches_naive_convolution():
    rng = np.random.default_rng(2)
    network = make_random_network(rng)
    for length in (0, 1, 2, 20, 9000):
        token_ids = np.append(
            np.zeros(max(length - 900, 0), int), rng.integers(0, 9, min(length, 900))
        )
        embedded = network.embeddings[np.pad(token_ids, 3)]
        activations = [
            np.einsum("td,tfd->f", embedded[i : i + 3], network.filters)
            for i in range(length + 4)
        ]
        assert network.peaks(token_ids)[0] == pytest.approx(np.max(activations, axis=0))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = make_random_network(rng)
    texts = [rng.integers(1, 9, size) for size in (1, 6, 11)]
    toxic = np.array([0, 1, 1])
    gradient, embedding_indices = gradients(network, texts, toxic)
    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(embedding_grad, embedding_indices, gradient.embeddings)
    for name, param_grad in vars(replace(gradient, embeddings=embedding_grad)).items():
        delta = rng.normal(size=param_grad.shape) * 1e-7
        delta[0] *= name != "embeddings"
        perturbed = replace(network, **{name: getattr(network, name) + delta})
        loss_delta = (
            log_loss(perturbed.margins(texts), toxic)
            - log_loss(network.margins(texts), toxic)
        ) / len(texts)
        assert loss_delta == pytest.approx((param_grad * delta).sum(), rel=1e-3)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "one"]
    docs = documents(spark, texts, ids=[None] * len(texts)).withColumns(
        {"score": F.lit("x"), "flagged": F.lit(7)}
    )
    scored = with_toxicity(docs, model).collect()
    assert len(scored) == len(texts) and all(
        0 < row.score < 0.3 and row.flagged is False for row in scored
    )


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, labels(spark, []))
    assert with_toxicity(empty_df, model).count() == 0
    assert rows(
        with_toxicity(documents(spark, ["any text"]), model), "score", "flagged"
    ) == [(0.5, False)]


def test_vocabulary_is_built_from_entire_training_split(spark):
    # Each shared word occurs in two texts, so it enters the vocabulary only if both are in the 80% training split.
    texts = [f"w{i // 2} only{i}" for i in range(20_000)]
    model = fit_toxicity_model(
        documents(spark, texts), labels(spark, [0] * len(texts)), steps=1
    )
    assert len(model.vocabulary.buckets[0]) == pytest.approx(0.8**2 * 10_000, rel=0.03)


def test_epoch_trains_on_every_example_in_shard(monkeypatch):
    rng = np.random.default_rng(4)
    seen_lengths = set()

    def spy_gradients(network, texts, toxic):
        seen_lengths.update(map(len, texts))
        return gradients(network, texts, toxic)

    monkeypatch.setattr(toxicity, "gradients", spy_gradients)
    shard = pa.table(
        {"label": [0, 1] * 50, "words": [[1] * size for size in range(100)]}
    )
    toxicity._train_on_shard(
        make_random_network(rng), np.ones((3, 5, 1)), shard, 1, rng
    )
    assert seen_lengths == set(range(100))


def test_sharded_training_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_EXAMPLES", 100)
    texts, toxic = examples(0, 400)
    docs = documents(spark, texts)
    labels_df = labels(spark, toxic)
    first, second = (
        fit_toxicity_model(docs.repartition(n), labels_df, steps=100) for n in (1, 5)
    )
    assert np.array_equal(first.network.as_matrix(), second.network.as_matrix())
    assert first.thresholds == second.thresholds
    texts, toxic = examples(1000, 200)
    assert (
        first.probabilities(pa.array(texts)) > first.default_threshold
    ).tolist() == list(map(bool, toxic))


def test_count_weighted_calibration_matches_repeated_examples():
    rng = np.random.default_rng(5)
    scores = rng.random(60)
    counts = rng.integers(1, 50, 60)
    languages = np.array(["en", "de", None] * 20, object)
    columns = scores, (rng.random(60) < scores).astype(int), languages
    repeated_columns = (np.repeat(column, counts) for column in columns)
    assert calibrate_thresholds(*columns, 1, 20, counts) == calibrate_thresholds(
        *repeated_columns, 1, 20
    )
