import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from creditloom.llm import count_filter, ngram_model, queries
from creditloom.llm.count_filter import CountFilter, shard_words
from creditloom.llm.ngram_model import score_texts, train_ngram_model
from creditloom.llm.parcels import decode_payload_keys, encode_shard_payloads
from tests.llm.corpus import (
    as_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    read_rows,
    get_fold,
    with_clashing_columns,
    split_words,
)
from tests.test_lost_work import drop_shuffle_and_cache_blocks

END_TOKEN = " "


def reference_baseline_scores(
    train_rows: list[tuple], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), END_TOKEN]
    )
    denominator = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), END_TOKEN]]
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        scores.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return scores


def reference_smoothed_scores(
    train_rows: list[tuple], rows: list[tuple], order: int
) -> list[float]:
    """Compute smoothed n-gram scores from quantised counts, without count filter false positives."""
    counts = Counter()
    for _, text in train_rows:
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        for end in range(2, len(tokens) + 1):
            counts.update(
                tokens[end - size : end] for size in range(1, min(order, end) + 1)
            )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    quantised = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )

    def compute_probability(tokens: tuple) -> float:
        if len(tokens) == 1:
            return (quantised[tokens] + 1) / denominator
        weight = 0.7 / (quantised[tokens[:-1]] + 200)
        return weight * quantised[tokens] + (
            1 - weight * quantised[tokens[:-1]]
        ) * compute_probability(tokens[1:])

    sequences = [(END_TOKEN, *split_words(text), END_TOKEN) for _, text in rows]
    return [
        sum(
            math.log10(compute_probability(tokens[:end][-order:]))
            for end in range(2, len(tokens) + 1)
        )
        for tokens in sequences
    ]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:3])) for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-10) for row in expected
    ]


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(2, 50_000)
    words = shard_words(keys[:50_000], counts)
    levels = CountFilter(words, np.array([0, len(words)])).levels(keys)
    exact_levels = np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    assert (levels >= exact_levels).all() and np.mean(levels > exact_levels) < 0.025


@pytest.mark.parametrize("shard_count", [1, 7, 100_000])
def test_shard_payload_round_trip_preserves_keys(shard_count):
    random_keys = np.random.default_rng(0).integers(2**64, size=1_000, dtype=np.uint64)
    keys = np.sort(np.append(random_keys, np.array([0, 2**63, 2**64 - 1], np.uint64)))
    payloads = encode_shard_payloads(keys, shard_count)
    assert decode_payload_keys(payloads).tolist() == keys.tolist()
    shard_ids = np.repeat(
        payloads["shard"].to_numpy(), payloads["edges"].value_lengths()
    )
    assert shard_ids.tolist() == count_filter.get_shard_ids(keys, shard_count).tolist()
    assert not len(decode_payload_keys(encode_shard_payloads(keys[:0], shard_count)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_smoothed_scores_match_reference(spark, order, monkeypatch):
    monkeypatch.setattr(count_filter, "BITS_PER_ENTRY", 2_000)
    rows = [(doc_id, " ".join(generate_words(doc_id, 200, 12))) for doc_id in range(60)]
    model = train_ngram_model(make_documents_df(spark, rows[:40]), order)
    scored_rows = (
        score_texts(make_documents_df(spark, rows), model).sort("doc_id").collect()
    )
    expected = reference_smoothed_scores(rows[:40], rows, order)
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-9)


def test_word_order_affects_ngram_score_but_not_baseline(spark):
    words = generate_words(0, 30)
    model = train_ngram_model(
        make_documents_df(spark, [(n, " ".join(words)) for n in range(300)])
    )
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 30))]
    original, shuffled = sorted(
        score_texts(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert 0 > original.score > original.base_score > shuffled.score


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, " ".join(generate_words(n, 50, 300))) for n in range(60)),
    ]
    train_rows = rows[::2]
    model = train_ngram_model(
        with_clashing_columns(make_documents_df(spark, train_rows)), 3, 1_000
    )
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    broadcast_scores = as_tuples(score_texts(docs_df, model))
    assert_close(
        [row[:4] for row in broadcast_scores],
        reference_baseline_scores(train_rows, rows),
    )
    assert_close(as_tuples(score_texts(docs_df, model, 0, 20)), broadcast_scores)


def test_multi_batch_scores_match_broadcast_after_block_loss(spark, monkeypatch):
    rows = [(doc_id, " ".join(generate_words(doc_id, 50, 300))) for doc_id in range(80)]
    docs_df = make_documents_df(spark, rows).repartition(3)
    model = train_ngram_model(docs_df.filter("doc_id < 60"), text_bytes_per_shard=2_000)
    expected = as_tuples(score_texts(docs_df, model))
    original_write = DataFrameWriter.parquet

    def write_and_drop_blocks(*args, **kwargs):
        original_write(*args, **kwargs)
        drop_shuffle_and_cache_blocks(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_blocks)
    monkeypatch.setattr(ngram_model, "_LONG_RUN_BYTES", 1_000)
    assert_close(
        as_tuples(score_texts(docs_df, model, max_broadcast_bytes=0)), expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_handles_empty_input(spark, max_broadcast_bytes):
    model = train_ngram_model(make_documents_df(spark, []))
    assert score_texts(
        make_documents_df(spark, []), model, max_broadcast_bytes
    ).isEmpty()
    scored_df = score_texts(
        make_documents_df(spark, [(1, "a b")]), model, max_broadcast_bytes
    )
    assert as_tuples(scored_df) == [(1, 3, 0, 0.0, 0.0)]


def test_baseline_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if get_fold(row[0], 7) != 2]
    scored_rows = queries.document_likelihoods(spark, sample_dir).collect()
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_close(actual, reference_baseline_scores(train_rows, rows))
    assert all(
        row.held_out == (get_fold(row.doc_id, 7) == 2) and row.score < 0
        for row in scored_rows
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(split_words(text)) + 1 for _, text in train_rows)
    }
