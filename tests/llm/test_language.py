"""Test Kneser-Ney models against a reference, and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoremill.llm import queries
from scoremill.llm.language import fit_identifier, detect_languages, extract_ngrams
from scoremill.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the an in er on re",
    "bb": "sch ung ein ge ü ver",
    "cc": "да не ко ль ст 𐐷",
}


def make_labelled_documents(spark, docs_per_language: int, first_seed: int = 0):
    languages = [*SYLLABLES] * docs_per_language
    texts = [
        generate_text(first_seed + n, 10 + n % 70, SYLLABLES[lang])
        for n, lang in enumerate(languages)
    ]
    return documents(
        spark, [(n, texts[n], None, lang) for n, lang in enumerate(languages)]
    )


def kneser_ney_probability(texts: list[str], ngram: str) -> float:
    padded_texts = [f"^^ {text} " for text in texts]
    ngram_counts = [
        Counter(text[n : n + 4] for text in padded_texts for n in range(len(text) - 3))
    ]
    for _ in range(3):
        ngram_counts.append(
            Counter(longer_ngram[1:] for longer_ngram in ngram_counts[-1])
        )
    probability = 2.0**-16
    for order, counts in enumerate(reversed(ngram_counts), 1):
        n1, n2 = (sum(n == k for n in counts.values()) + 1 for k in (1, 2))
        discount, suffix = n1 / (n1 + 2 * n2), ngram[-order:]
        if context_counts := [
            n for other, n in counts.items() if other[:-1] == suffix[:-1]
        ]:
            smoothed_count = (
                max(counts[suffix] - discount, 0)
                + discount * len(context_counts) * probability
            )
            probability = smoothed_count / sum(context_counts)
    return probability


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_identifier(
        make_labelled_documents(spark, 3000).union(
            documents(spark, make_edge_case_rows())
        )
    )


def test_probabilities_match_reference(spark):
    texts = ["abra cadabra", "a", "bad cab ad"]
    rows = [(n, f"1. {text.upper()}!", None, "x") for n, text in enumerate(texts)]
    model = fit_identifier(documents(spark, rows))
    ngrams, _ = extract_ngrams(pa.array(["", "cadabz,  ab"]), model.symbols)
    expected = [
        kneser_ney_probability(texts, "^^ cadabz ab "[n : n + 4]) for n in range(10)
    ]
    assert model.probabilities(ngrams)[0] == pytest.approx(expected, rel=1e-5)


def test_large_model_is_table_backed_and_probabilities_sum_to_one(spark):
    model = fit_identifier(make_labelled_documents(spark, 30), max_ngrams=300)
    assert not model.models
    model = model.holding(model.stored.toArrow())
    assert (
        sum(
            len(ngram_probs.hashes)
            for language_model in model.models
            for ngram_probs, _ in language_model
        )
        > 300
    )
    context = extract_ngrams(pa.array(["thean"]), model.symbols)[0][3] >> 16 << 16
    probabilities = model.probabilities(context + np.arange(1 << 16, dtype=np.uint64))
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_low_resource_language_model_is_unaffected_by_class_imbalance(spark):
    rows = [(n, generate_text(n, 200, SYLLABLES["aa"]), None, "aa") for n in range(300)]
    rows.append((300, generate_text(0, 12, SYLLABLES["bb"]), None, "bb"))
    model = fit_identifier(documents(spark, rows), max_ngrams=300)
    test_df = make_labelled_documents(spark, 20, 10**6).where("lang != 'cc'")
    actual = collect_sorted_tuples(
        detect_languages(test_df, model, keep=["lang"]), "lang", "language"
    )
    assert actual == [("aa", "aa")] * 20 + [("bb", "bb")] * 20
    minority_df = documents(spark, rows[-1:])
    minority_model = fit_identifier(minority_df)
    assert collect_sorted_tuples(
        detect_languages(minority_df, model), "bits"
    ) == collect_sorted_tuples(detect_languages(minority_df, minority_model), "bits")


def test_table_backed_models_match_in_memory_models(spark):
    train_df = make_labelled_documents(spark, 200)
    in_memory, table_backed = (
        fit_identifier(train_df, rejection_rate=0.2, max_ngrams=n) for n in (10**6, 300)
    )
    assert (
        np.isfinite(in_memory.allowed).all()
        and (in_memory.allowed == table_backed.allowed).all()
    )
    test_df = make_labelled_documents(spark, 20, 10**6).union(
        documents(spark, make_edge_case_rows())
    )
    passthrough_columns = ["doc_id", "score", "odd name.`x`"]
    for df in (test_df, documents(spark, [(1, None)]), documents(spark, [])):
        expected_df, actual_df = (
            detect_languages(df, model, keep=passthrough_columns)
            for model in (in_memory, table_backed)
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert collect_sorted_tuples(actual_df, "*") == collect_sorted_tuples(
            expected_df, "*"
        )


def test_detects_known_languages_and_rejects_unknown_ones(spark, identifier):
    known_pdf = detect_languages(
        make_labelled_documents(spark, 200, 10**6), identifier, keep=["lang"]
    ).toPandas()
    assert (known_pdf["language"] == known_pdf["lang"]).all() and known_pdf[
        "score"
    ].between(0.9, 1).all()
    assert known_pdf["rejected"].mean() < 0.05
    unknown_df = documents(
        spark, [(n, generate_text(n, 30, "ki wa zu mo pe the")) for n in range(50)]
    )
    assert all(
        row.rejected for row in detect_languages(unknown_df, identifier).collect()
    )


def test_handles_edge_case_rows(spark, identifier):
    rows = [*make_edge_case_rows(), (20, "12 + 3 😀 \u0301")]
    predictions = detect_languages(documents(spark, rows), identifier).collect()
    assert (
        len(predictions) == len(rows)
        and len({row for row in predictions if row.doc_id == 5}) == 1
    )
    assert {row.doc_id for row in predictions if row.language not in SYLLABLES} == {
        0,
        1,
        2,
        3,
        20,
    }
    assert all(
        row.score == 0 if row.language == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_handles_ties_and_empty_inputs(spark):
    docs_df = documents(spark, [(1, "some text")])
    tied_model = fit_identifier(
        documents(spark, [(1, None, None, "b"), (2, "", None, "a")])
    )
    assert collect_sorted_tuples(
        detect_languages(docs_df, tied_model), "language", "score"
    ) == [("a", 0.5)]
    empty_model = fit_identifier(documents(spark, []))
    assert collect_sorted_tuples(
        detect_languages(docs_df, empty_model), "language", "score"
    ) == [("und", 0.0)]
    assert detect_languages(documents(spark, []), tied_model).isEmpty()


def test_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_identifier(make_labelled_documents(spark, 1), max_languages=2)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.identify_languages(spark, sample_dir).where("held_out")
    joined_pdf = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    assert 280 < len(joined_pdf) < 390
    assert (joined_pdf["lang_pred"] == joined_pdf["lang"]).mean() > 0.97
