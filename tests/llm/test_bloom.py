from pyspark.sql.functions import lit, nullif

from creditloom.llm.bloom import BlockedBloom
from tests.support import get_physical_plan


def test_no_false_negatives_and_low_false_positive_rate(spark):
    bloom = BlockedBloom.of(spark.range(0, 200_000, 10), "id")
    candidates_df, absent_df = bloom.split(spark.range(200_000), "id")
    assert absent_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() + absent_df.count() == 200_000
    assert 0 < candidates_df.filter("id % 10 != 0").count() < 0.005 * 180_000
    assert "hashpartitioning" not in get_physical_plan(candidates_df)


def test_respects_max_blocks_and_supports_null_keys(spark):
    keys_df = spark.range(10_000).select(nullif("id", lit(0)).alias("id"))
    bloom = BlockedBloom.of(keys_df, "id", max_blocks=4)
    assert bloom.blocks.count() == 4
    assert bloom.split(keys_df, "id")[1].isEmpty()


def test_empty_filter_matches_no_keys(spark):
    candidates_df, absent_df = BlockedBloom.of(spark.range(0), "id").split(
        spark.range(5), "id"
    )
    assert (candidates_df.count(), absent_df.count()) == (0, 5)
