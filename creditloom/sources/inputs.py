"""Read the lender's input tables: one Parquet file or directory each, under a common root."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingTableError(LookupError):
    """Raised when a required table does not exist or cannot be read."""


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its stored schema."""
    path = get_input_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise MissingTableError(f"cannot read the table {name} at {path}") from error


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use at least half of the cores.

    This is only worthwhile before work that costs much more per row than a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
