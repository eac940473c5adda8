"""Test that results are unchanged when shuffle and cache blocks are lost between Spark actions."""

import pytest
from pyspark.sql import DataFrameWriter

from creditloom.llm import queries
from tests.llm.corpus import to_sorted_tuples
from tests.test_lost_work import drop_shuffle_and_cache_blocks


@pytest.mark.parametrize(
    "job",
    [
        queries.document_secrets,
        queries.duplicate_groups,
        queries.source_mix,
        queries.nearest_vectors,
        queries.document_likelihoods,
    ],
)
def test_result_is_unchanged_by_block_loss_after_each_action(
    spark, small_dir, monkeypatch, job
):
    expected = to_sorted_tuples(job(spark, small_dir))

    def inject_block_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            drop_shuffle_and_cache_blocks(spark)
            return result

        return wrapper

    df_class = type(spark.range(0))
    actions = [(df_class, name) for name in ("checkpoint", "collect", "count")]
    for cls, name in [*actions, (DataFrameWriter, "parquet")]:
        monkeypatch.setattr(cls, name, inject_block_loss(getattr(cls, name)))
    assert to_sorted_tuples(job(spark, small_dir)) == expected
