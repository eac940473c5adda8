import random

import numpy as np

from creditloom.llm import language_id, queries
from creditloom.llm.language_id import (
    fit_svm,
    identify_languages,
    extract_text_features,
    train_classifier,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    get_fold,
    with_clashing_columns,
)

# Synthetic languages. The first three differ by a single syllable.
SYLLABLES = {
    "da": ["sk", "en", "og", "hv", "øj"],
    "no": ["sk", "en", "og", "hv", "øy"],
    "sv": ["sk", "en", "og", "hv", "öj"],
    "it": ["zi", "one", "gli", "che"],
    "invented": ["ку", "ми", "жа"],
}


def make_synthetic_documents(docs_per_language: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            doc_id,
            " ".join("".join(rng.choices(syllables, k=3)) for _ in range(20)),
            lang,
        )
        for doc_id in range(docs_per_language)
        for lang, syllables in SYLLABLES.items()
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(row.held_out == (get_fold(row.doc_id, 4) == 2) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_distinguishes_similar_languages_within_family(spark):
    model = train_classifier(
        make_documents_df(spark, make_synthetic_documents(200, 0)),
        texts_per_language=60,
    )
    assert model.families == [("da", "no", "sv"), ("invented",), ("it",)]
    assert len(model.weights) == 3 + 3
    predictions_df = identify_languages(
        make_documents_df(spark, make_synthetic_documents(40, 1)), model
    )
    assert predictions_df.filter("lang_pred != lang").isEmpty()


def test_model_is_independent_of_partitioning_and_uses_full_text(spark):
    rows = make_synthetic_documents(30, 0)
    model = train_classifier(make_documents_df(spark, rows, 1))
    assert np.array_equal(
        model.weights, train_classifier(make_documents_df(spark, rows[::-1], 5)).weights
    )
    assert model.predict("zionegli " * 2_000 + "кумижа " * 60_000)[0] == "invented"


def test_features_are_independent_of_chunk_size(monkeypatch):
    expected = extract_text_features("Ein längerer Text, in Stücken gelesen.")
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 5)
    assert np.array_equal(
        extract_text_features("Ein längerer Text, in Stücken gelesen."), expected
    )


def test_svm_finds_maximum_margin():
    vectors = np.array([[1.0, 0.0], [0.8, 0.6], [0.6, 0.8], [0.0, 1.0]])
    weights = fit_svm(vectors, np.array([1, 1, -1, -1]), cost=1_000)
    assert np.allclose(weights, [5, -5], atol=0.3)


def test_handles_edge_case_rows(spark):
    rows = [(*row, "en") for row in make_edge_case_rows()] + [
        (1, "unlabelled"),
        (2, "1 2", "digits"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    predictions_df = identify_languages(docs_df, train_classifier(docs_df)).select(
        "doc_id", "lang_pred", "score"
    )
    has_letter = [any(map(str.isalpha, row[1] or "")) for row in rows]
    expected = [
        (r[0], "en", 1.0) if x else (r[0], "und", 0.0) for r, x in zip(rows, has_letter)
    ]
    assert to_sorted_tuples(predictions_df) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    model = train_classifier(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    assert model.predict("words") == ("und", 0.0)
