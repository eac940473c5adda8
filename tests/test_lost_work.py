"""Test that results are unchanged when executors lose shuffle and cache blocks between actions."""

import pytest

from creditloom.plans import book_statistics, modelling, portfolio, scoring
from tests.support import to_sorted_tuples


def drop_shuffle_and_cache_blocks(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        book_statistics.loan_status_history,
        scoring.score_deciles,
        portfolio.yield_ranked_baseline,
        modelling.train_default_model,
    ],
)
def test_job_recovers_from_block_loss_after_each_action(
    spark, small_dir, monkeypatch, job
):
    expected = to_sorted_tuples(job(spark, small_dir))

    def with_block_loss(action):
        def wrapper(df, *args, **kwargs):
            result = action(df, *args, **kwargs)
            drop_shuffle_and_cache_blocks(spark)
            return result

        return wrapper

    df_class = type(spark.range(0))
    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(df_class, name, with_block_loss(getattr(df_class, name)))
    assert to_sorted_tuples(job(spark, small_dir)) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
