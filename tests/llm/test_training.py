import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, rows, settings
from textgate.llm.training import get_labelled_examples
from textgate.operators import deletion_vectors
from textgate.sources.tables import create_local_df
from textgate.storage.scratch import stored

# Synthetic documents and labels.
UNIQUE_DOCS = [
    (1, "one", "en"),
    (2, None, None),
    (3, "", "de"),
    (4, "unlabelled", "en"),
    (None, "no id", "en"),
]
DUPLICATE_DOCS = [
    (5, "b", "en"),
    (5, "a", "fr"),
    (6, "twin", "en"),
    (6, "twin", "en"),
    (7, "disputed", "en"),
]
LABELS = [
    (1, 1),
    (1, 1),
    (2, 0),
    (3, 1),
    (4, None),
    (4, 2),
    (None, 1),
    (5, 0),
    (6, 1),
    (7, 0),
    (7, 1),
    (99, 1),
]
EXPECTED_EXAMPLES = [
    (1, 1, "one", "en"),
    (2, 0, None, None),
    (3, 1, "", "de"),
    (5, 0, "a", "fr"),
    (6, 1, "twin", "en"),
]
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def add_sampling_hashes(spark, examples, id_type):
    df = create_local_df(
        spark, examples, f"doc_id {id_type}, label int, text string, lang string"
    )
    return rows(df.select(F.xxhash64("doc_id"), "label", "text", "lang"))


@pytest.mark.parametrize("source", ["files", "files in portions", "computed"])
def test_returns_one_example_per_labelled_id_despite_duplicate_and_invalid_rows(
    spark, monkeypatch, source
):
    docs = create_local_df(spark, UNIQUE_DOCS + DUPLICATE_DOCS, DOCUMENTS_SCHEMA)
    docs = docs if source == "computed" else stored(docs.coalesce(2), "documents")
    if source == "files in portions":
        monkeypatch.setattr(deletion_vectors, "BROADCAST_BYTES", 400)
    examples = get_labelled_examples(
        docs, create_local_df(spark, LABELS, "doc_id bigint, label int"), "lang"
    )
    assert rows(examples) == add_sampling_hashes(spark, EXPECTED_EXAMPLES, "bigint")


def test_sampling_hash_uses_doc_id_from_labels_table(spark):
    labels = create_local_df(spark, [("1", 1), ("03", 0)], "doc_id string, label int")
    examples = get_labelled_examples(
        create_local_df(spark, UNIQUE_DOCS, DOCUMENTS_SCHEMA), labels, "lang"
    )
    assert rows(examples) == add_sampling_hashes(
        spark, [("1", 1, "one", "en"), ("03", 0, "", "de")], "string"
    )


def test_documents_with_unique_ids_join_labels_without_shuffle(spark):
    docs = stored(create_local_df(spark, UNIQUE_DOCS, DOCUMENTS_SCHEMA), "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            get_labelled_examples(
                docs, create_local_df(spark, LABELS, "doc_id bigint, label int"), "lang"
            )
        )
    assert "hashpartitioning" not in plan and "text" in plan
