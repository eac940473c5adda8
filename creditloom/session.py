"""Spark session defaults and configuration helpers. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The iterative jobs use more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Get or create the Spark session.

    Runs in local mode if ``local_cores`` is set. Otherwise the master, memory and shuffle
    partition count come from ``spark-submit`` and the cluster defaults.
    """
    builder = SparkSession.builder.appName("creditloom").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(SHUFFLE_PARTITIONS, local_cores)
            .config("spark.driver.memory", local_memory)
            .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        )
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as with ``local[8]``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans in the block, even if the executor count changes."""
    parallelism = spark.sparkContext.defaultParallelism
    return preferring(spark, {"spark.sql.files.minPartitionNum": str(parallelism)})
