"""Calibrate predicted probabilities with a monotonic mapping."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from creditloom.sources.scratch import checkpoint


def with_calibrated_pd(scored: DataFrame) -> DataFrame:
    """Add ``calibrated_pd`` by fitting an isotonic regression of ``is_default`` on the score.

    Equal scores are pre-aggregated into one weighted point, so a score shared by many loans does
    not cause task skew. MLlib pools each score range on its executor and merges only the
    resulting steps.
    """
    weighted_points = scored.groupBy("prob_default").agg(
        avg("is_default").alias("default_rate"), count("*").alias("loans")
    )
    regression = IsotonicRegression(
        featuresCol="prob_default",
        labelCol="default_rate",
        weightCol="loans",
        predictionCol="calibrated_pd",
    )
    return regression.fit(checkpoint(weighted_points)).transform(scored)
