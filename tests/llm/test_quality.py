"""Test the k-NN quality classifier against brute force, and its accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from scoremill.llm import queries
from scoremill.llm.quality import QualityClassifier, predict_knn
from scoremill.llm.text_terms import term_frequencies
from scoremill.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def make_quality_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def generate_sample_text(seed: int) -> str:
    """Generate clean text for odd seeds and deliberately corrupted text for even seeds."""
    return (
        generate_text(seed, 60)
        if seed % 2
        else generate_text(seed, 60).upper().replace(" ", "!! ")
    )


def test_knn_matches_brute_force_cosine_search():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(260, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = vectors[60:]
    labels = rng.integers(0, 2, 200).astype(float)
    for query, score in zip(
        vectors[:60], predict_knn(vectors[:60], examples, labels, 7)
    ):
        nearest_indices = np.argsort(examples @ query)[-7:]
        weights = (examples[nearest_indices] @ query) ** 4
        assert score == pytest.approx(
            np.average(labels[nearest_indices], weights=weights)
        )


def test_knn_includes_all_neighbours_tied_at_rank_k():
    examples = np.ones((4, 1))
    labels = np.array([1.0, 0, 0, 0])
    assert predict_knn(np.array([[1.0], [-1.0]]), examples, labels, 1).tolist() == [
        0.25,
        0.25,
    ]


def test_term_frequencies_are_independent_of_batching():
    texts = pa.array(EDGE_CASE_TEXTS[1:] * 2)
    unbatched = [term_frequencies(texts[n : n + 1])[0] for n in range(len(texts))]
    assert (term_frequencies(texts) == unbatched).all()


def test_classifier_respects_max_examples_and_handles_edge_cases(spark):
    rows = [
        (n, generate_sample_text(n)) for n in range(100, 300)
    ] + make_edge_case_rows()
    edge_case_labels = [
        (None, 1),
        (101, None),
        (102, 7),
        (103, 1),
        (5, 0),
        (5, 1),
        (0, 0),
        (999, 1),
    ]
    labels_df = make_quality_labels(
        spark, [(n, n % 2) for n in range(100, 200)] + edge_case_labels
    )
    classifier = QualityClassifier.fit(
        documents(spark, rows), labels_df, max_examples=64
    )
    assert len(classifier.labels) == 64
    scores = collect_sorted_tuples(
        classifier.score(documents(spark, rows)), "doc_id", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(round(dict(scores)[n]) == n % 2 for n in range(200, 300))
    assert dict(scores)[0] == dict(scores)[1]
    assert classifier.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0)], 0.0)])
def test_falls_back_to_label_mean_with_too_few_labels(spark, labels, score):
    docs_df = documents(spark, [(1, "one text"), (2, "and another")])
    scored_df = QualityClassifier.fit(
        docs_df, make_quality_labels(spark, labels)
    ).score(docs_df)
    assert collect_sorted_tuples(scored_df, "doc_id", "score") == [
        (1, score),
        (2, score),
    ]


def test_query_is_accurate_without_leaking_held_out_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = queries.score_quality(spark, sample_dir)
    joined_pdf = scored_df.join(labels_df, "doc_id").toPandas()
    assert list(joined_pdf["held_out"]) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in joined_pdf["doc_id"]
    ]
    held_out_pdf = joined_pdf[joined_pdf["held_out"]]
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() > 0.97

    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"abs(int({queries.IS_HELD_OUT}) - quality) AS quality"
    )
    docs_df = read_table(spark, sample_dir, "documents")
    refit_scores = dict(
        queries.fit_default_classifier(docs_df, flipped_labels_df)
        .score(docs_df)
        .collect()
    )
    assert refit_scores == pytest.approx(
        dict(collect_sorted_tuples(scored_df, "doc_id", "score"))
    )
