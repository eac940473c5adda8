"""Random forest challenger: tests if interactions and non-linear effects beat the scorecard."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, get, lit, zeroifnull

from creditloom.functions.literals import typed_literal
from creditloom.functions.searching import index_of
from creditloom.model.scorecard import Scorecard, build_model_inputs, split_terms
from creditloom.model.splits import SEED
from creditloom.sources.scratch import cached

_LOANS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def with_challenger_pd(
    train_df: DataFrame,
    test_df: DataFrame,
    scorecard: Scorecard,
    num_trees: int = 20,
    max_depth: int = 6,
) -> DataFrame:
    """Add ``challenger_pd`` to ``test_df`` using a random forest trained on ``train_df``.

    ``scorecard`` must be fitted on ``train_df``. The forest uses the same numeric features and
    encodes loan purpose as its scorecard offset: one risk-ordered feature at any cardinality.

    A random forest trains all its trees in shared passes, whereas boosting needs new passes per
    tree. Its leaves hold default rates, so their mean is a probability. Bootstrap sampling depends
    on row order, so rows are repartitioned and sorted by id to make the result independent of the
    input partitioning.
    """
    numeric_terms, indicators = split_terms(scorecard.terms)
    purpose_idx = index_of([term.purpose for term in indicators], col("purpose"))
    offset = get(
        typed_literal([term.slope for term in indicators], "array<double>"), purpose_idx
    )
    feature_array = array_append(build_model_inputs(numeric_terms), zeroifnull(offset))
    features = array_to_vector(feature_array).alias("inputs")
    num_loans = train_df.count()
    if not num_loans:
        return test_df.withColumn("challenger_pd", lit(0.0))
    num_partitions = max(_MIN_PARTITIONS, math.ceil(num_loans / _LOANS_PER_PARTITION))
    partitioned_df = train_df.repartition(
        num_partitions, "loan_id"
    ).sortWithinPartitions("loan_id")
    forest = RandomForestRegressor(
        featuresCol="inputs",
        labelCol="is_default",
        predictionCol="challenger_pd",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=25,
        subsamplingRate=0.5,
        seed=SEED,
    )
    with cached(partitioned_df.select(features, "is_default")) as examples:
        model = forest.fit(examples)
    return model.transform(test_df.select("*", features)).drop("inputs")
