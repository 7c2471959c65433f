"""Test the quality classifier on held-out labels. The spam texts are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from submart.llm.network import fit_network, fit_temperature
from submart.llm.quality import QualityClassifier, is_held_out
from submart.llm.queries import quality_scores
from submart.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_word_vectors
from tests.comparing import assert_rows, assert_tables_equal, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.sources import create_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, large_source):
    labels = pq.read_table(f"{large_source}/labels.parquet").to_pandas()
    scores = quality_scores(spark, large_source).toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert all(
        (rows.predicted == quality).mean() > 0.95
        for quality, rows in held_out.groupby("quality")
    )
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.01)


def test_held_out_labels_and_metadata_columns_do_not_leak_into_scores(
    spark, sample_source, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{sample_source}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.withColumns({"lang": lit("xx"), "source": lit("yy")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_tables_equal(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, sample_source)
    )


def test_words_with_same_context_get_same_vector(spark):
    vectors = learn_word_vectors(
        create_documents_df(
            spark, enumerate(["the cat sleeps", "the dog sleeps", "we sing loudly"])
        )
    )
    cat, dog, sing = pool_word_vectors(vectors, pa.array(["cat", "dog", "sing"]))[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ sing) < 0.7


def test_large_vocabulary_preserves_per_word_vectors_and_counts(spark):
    large_vocab_text = " ".join(f"w{n}" for n in range(300_000))
    rare_words = [f"rare{n}" for n in range(50)]
    docs = create_documents_df(
        spark,
        enumerate(
            [
                large_vocab_text,
                *(f"the {word} sleeps" for word in rare_words),
                *["the cat sleeps"] * 300,
            ]
        ),
    )
    full_vectors = learn_word_vectors(docs)
    capped_vectors = learn_word_vectors(docs, slots=100)
    unknown, cat, *rare_vectors = pool_word_vectors(
        full_vectors, pa.array(["unknown", "cat", *rare_words])
    )[:, :DIMENSIONS]
    assert np.array(rare_vectors) @ cat == pytest.approx(1)
    assert not unknown.any()
    assert (len(full_vectors.keys), len(capped_vectors.keys)) == (300_053, 100)
    for vectors in (full_vectors, capped_vectors):
        assert pool_word_vectors(vectors, pa.array([large_vocab_text]))[
            0, -3:
        ] == pytest.approx([1, 1 / 300_000, 0])


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels_with_max_examples(spark):
    labelled_rows = [
        (100 + n, generate_text(n, 50) if n % 2 else f"BUY!! {n} " * 20)
        for n in range(200)
    ]
    labels = [(n, n % 2) for n, _ in labelled_rows] + [
        (None, 1),
        (4, None),
        (5, 1),
        (5, 0),
        (6, 7),
        (999, 1),
    ]
    docs = create_documents_df(spark, EDGE_CASE_ROWS + labelled_rows)
    scored = QualityClassifier.fit(
        docs, create_dataframe(spark, labels, LABELS_SCHEMA), max_examples=80
    ).score(docs)
    rows = rows_of(scored.select("doc_id", "text", "score"))
    scores = {text: score for _, text, score in rows}
    assert len(rows) == len(EDGE_CASE_ROWS + labelled_rows)
    assert all(
        0 <= score <= 1 and score == scores[text or ""] for _, text, score in rows
    )
    assert all((scores[text] > 0.5) == n % 2 for n, text in labelled_rows)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:4]], ids=["no documents", "no labels"]
)
def test_scores_default_to_half_without_training_examples(spark, rows):
    docs = create_documents_df(spark, rows)
    assert_rows(
        QualityClassifier.fit(docs, create_dataframe(spark, [], LABELS_SCHEMA))
        .score(docs)
        .select("score"),
        [(0.5,)] * len(rows),
    )
