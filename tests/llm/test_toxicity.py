"""The toxic terms and their obfuscated variants are synthetic test data."""

import random

import pytest

from creditloom.functions.literals import create_literal_df
from creditloom.llm import queries
from creditloom.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpus import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    read_rows,
    get_fold,
    with_clashing_columns,
)

LEXICON = Lexicon(
    {"idiot*": 1, "idiotic": 0.5, "loser": 1, "trash": 0.5, "sot": 1, "go away": 1}
)
EXPECTED_HIT_COUNTS = {
    "You IDIOT!": 1,
    "1d10t, l0$3r and 1oser": 3,
    "іdіоt ｉｄｉｏｔ id\u200biot «idiot» tr@sh": 5,
    "loser$$$ loser_loser": 3,
    "idiotic": 1,
    "go,\naway": 1,
    "closer to the trashcan in room 507": 0,
    "an idiot-proof trash can": 0,
    "trash can trash": 1,
}


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def test_handles_obfuscation_word_boundaries_and_exceptions(spark):
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(EXPECTED_HIT_COUNTS)), LEXICON
    )
    assert (
        dict(to_sorted_tuples(scored_df.select("text", "hits"))) == EXPECTED_HIT_COUNTS
    )


def test_weights_are_normalized_by_full_text_length(spark):
    filler = "word " * 48
    texts = [
        f"{filler}idiotic trash",
        f"{filler * 500}idiot",
        filler * 500 + "idiot " * 500,
    ]
    rows = (
        score_toxicity(make_documents_df(spark, enumerate(texts)), LEXICON)
        .sort("doc_id")
        .collect()
    )
    assert rows[0].density == pytest.approx(1.5 / 100) and rows[
        0
    ].score == pytest.approx(0.75)
    assert [row.predicted for row in rows] == [1, 0, 1]


def test_edge_case_rows_are_not_flagged(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (1, "idiot"), (1, "idiot")])
    )
    scored_df = score_toxicity(docs_df, LEXICON).select("doc_id", "predicted")
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(
        [*((doc_id, 0) for doc_id, _ in make_edge_case_rows()), (1, 1), (1, 1)]
    )
    assert to_sorted_tuples(drop_toxic(docs_df, LEXICON)) == to_sorted_tuples(
        docs_df.filter("NOT text <=> 'idiot'")
    )


def test_learn_lexicon_finds_stems_and_is_robust_to_duplicates(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    labels = [(None, 1), (10_000, 1), (10_001, None)]
    for doc_id in range(400):
        words = generate_words(doc_id, 100, 500)
        is_toxic = doc_id % 8 == 0
        for _ in range(4 * is_toxic):
            words.insert(rng.randrange(100), "zorg" + rng.choice("abcdef"))
        rows.append((doc_id, " ".join(words + ["zorgful"] * (doc_id in (1, 2, 3)))))
        labels += [(doc_id, int(is_toxic)), (doc_id, 0)]
    rows += [(doc_id, "zorga zorgb and a rarity") for doc_id in range(400, 600)]
    labels += [(doc_id, 1) for doc_id in range(400, 600)]

    lexicon = learn_lexicon(
        with_clashing_columns(make_documents_df(spark, rows)),
        make_labels_df(spark, labels),
    )
    assert "zorg*" in lexicon.weights and all(
        term.startswith("zorg") for term in lexicon.weights
    )
    unseen_texts = [
        "zorgz z0rgy zorgx",
        "zorgful zorgful zorgful",
        "a rarity",
        " ".join(generate_words(-1, 50)),
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(unseen_texts)), lexicon
    ).sort("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 0, 0, 0]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_insufficient_training_data(spark, labels):
    docs_df = make_documents_df(spark, [(1, "some words")])
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, labels))
    assert score_toxicity(docs_df, lexicon).first().score == 0
    assert score_toxicity(make_documents_df(spark, []), lexicon).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.document_toxicity(spark, sample_dir).collect()
    assert all(row.held_out == (get_fold(row.doc_id, 5) == 0) for row in rows)
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives >= 4 * false_negatives
        and true_positives > 0
        and false_positives == 0
    )
