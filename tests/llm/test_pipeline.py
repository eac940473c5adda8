"""The toxic text and the credential are synthetic test data."""

import pytest

import corpus_pipeline
from creditloom.functions.literals import create_literal_df
from creditloom.llm.secret_scan import MASK
from creditloom.sources.inputs import get_input_path, read_input
from creditloom.sources.scratch import stored
from tests.llm.corpus import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
    split_words,
)


def test_each_stage_processes_injected_and_edge_case_rows(spark, sample_dir):
    text = " ".join(generate_words(0, 300))
    injected_rows = [
        (-1, "you stupid idiot, you worthless moron"),
        (-2, f"{text} and more"),
        (-3, text),
        (-4, "log in with password=opensesame today"),
    ]
    extra_df = make_documents_df(spark, [*injected_rows, *make_edge_case_rows()])
    docs_df = with_clashing_columns(
        read_input(spark, sample_dir, "documents").union(extra_df)
    )
    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, sample_dir), name)
        results.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed, encoded = results

    def get_extra_ids(rows):
        return to_sorted_tuples(row.doc_id for row in rows if row.source is None)

    assert get_extra_ids(non_toxic) == to_sorted_tuples(
        [-2, -3, -4, *(doc_id for doc_id, _ in make_edge_case_rows())]
    )
    assert -3 in get_extra_ids(deduplicated) and -2 not in get_extra_ids(deduplicated)
    texts_with_words = [row.text for row in deduplicated if split_words(row.text)]
    assert len(set(texts_with_words)) == len(texts_with_words)
    assert to_sorted_tuples(row.doc_id for row in redacted) == to_sorted_tuples(
        row.doc_id for row in deduplicated
    )
    assert f"log in with password={MASK} today" in [row.text for row in redacted]
    assert all(row.n_chars == len(row.text) for row in redacted if row.text)
    assert set(mixed) <= set(redacted)
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert to_sorted_tuples(row.doc_id for row in encoded) == to_sorted_tuples(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_empty_tables(spark, tmp_path):
    labels_df = create_literal_df(spark, [], "doc_id bigint, toxic int")
    labels_df.write.parquet(get_input_path(str(tmp_path), "labels"))
    make_documents_df(spark, []).write.parquet(
        get_input_path(str(tmp_path), "documents")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "ids" in result_df.columns
