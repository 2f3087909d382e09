"""Tests for the toxicity classifier. All insults and group names in the test data are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from fetemart.llm.arrays import bounds_from_lengths
from fetemart.llm.factorization_machine import FactorizationMachine
from fetemart.llm.jobs import document_toxicity, read_table
from fetemart.llm.toxicity import toxicity_score, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_folder,
    with_clashing_columns,
)

INSULTS = ("dolt", "boor", "churl")
GROUPS = ("elves", "fauns", "ents")


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, toxic int")
    )


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_score(model)
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def generate_labeled_posts(seed: int, count: int) -> tuple[list[str], np.ndarray]:
    """Generate texts and labels, where a text is toxic only if it has at least one insult and one group name."""
    rng, texts, toxic = random.Random(seed), [], []
    for _ in range(count):
        insults, groups = (
            rng.sample(words, rng.choice([0, 0, 1, 1, 3]))
            for words in (INSULTS, GROUPS)
        )
        texts.append(" ".join(generate_words(rng, 5) + insults + groups))
        toxic.append(int(bool(insults and groups)))
    return texts, np.array(toxic)


def test_pairwise_model_learns_interactions_that_additive_model_misses(spark):
    (texts, toxic), (test_texts, y_test) = generate_labeled_posts(
        0, 1500
    ), generate_labeled_posts(1, 400)
    training = documents(spark, enumerate(texts)), labels(
        spark, enumerate(toxic.tolist())
    )
    pairwise, additive = (
        scores(spark, train_toxicity_model(*training, rank=rank), test_texts)
        for rank in (8, 0)
    )
    assert pairwise[y_test == 1].min() > pairwise[y_test == 0].max()
    assert additive[y_test == 1].min() < additive[y_test == 0].max()
    assert ((pairwise >= 0.3) == y_test).all()


def test_factorization_machine_sums_over_all_feature_pairs():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(5, 2)))
    interaction_term = sum(
        model.factors[a] @ model.factors[b] for a, b in ((0, 2), (0, 4), (2, 4))
    )
    logits = np.array([0.3, 0.3 + model.weights[[0, 2, 4]].sum() + interaction_term])
    np.testing.assert_allclose(
        model.probabilities(np.array([0, 2, 4]), bounds_from_lengths([0, 3])),
        1 / (1 + np.exp(-logits)),
    )


def test_held_out_documents_are_classified(spark):
    scored_df = document_toxicity(spark, sample_folder("sf0.1"))
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = (
        scored_df.join(read_table(spark, sample_folder("sf0.1"), "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (rows.predicted == (rows.score >= 0.3)).all()
    assert (
        rows.predicted[rows.toxic == 1].mean() >= 0.9
        and rows.predicted[rows.toxic == 0].mean() <= 0.01
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, 1 - col("toxic")
    ).otherwise(col("toxic"))
    read_table(spark, sample_folder(), "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_folder(), "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    changed, original = (
        sorted(document_toxicity(spark, folder).collect())
        for folder in (str(tmp_path), sample_folder())
    )
    assert changed == original


def test_handles_edge_case_texts_and_labels(large_table_spark):
    texts, toxic = generate_labeled_posts(2, 600)
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "dolt")]
    edge_case_labels = [
        (600, 0),
        (601, 0),
        (601, 0),
        (602, None),
        (603, 7),
        (607, 0),
        (None, 1),
        (10**9, 1),
    ]
    training = documents(large_table_spark, rows), labels(
        large_table_spark, [*enumerate(toxic.tolist()), *edge_case_labels]
    )
    model = train_toxicity_model(*training, max_examples=500)
    *benign_scores, toxic_suffix_score = scores(
        large_table_spark, model, [*EDGE_CASE_TEXTS, "calm " * 200_000 + "DOLT, Elves!"]
    )
    assert (
        len(set(benign_scores)) == 1
        and 0 <= benign_scores[0] < 0.3 < toxic_suffix_score <= 1
    )


@pytest.mark.parametrize(
    ("rows", "toxic", "rejected"),
    [([], 1, False), ([(1, "a")], 0, False), ([(1, None)], 1, True)],
)
def test_handles_empty_or_single_document_training_set(spark, rows, toxic, rejected):
    model = train_toxicity_model(documents(spark, rows), labels(spark, [(1, toxic)]))
    assert (scores(spark, model, ["a", None]) >= 0.3).tolist() == [rejected] * 2
    assert len(scores(spark, model, [])) == 0
