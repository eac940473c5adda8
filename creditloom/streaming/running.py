"""Run streaming queries and replay stored tables as streams.

Each query processes all available data and then stops. Its checkpoint is stored in the warehouse
under its name, so after a pause or crash the next run resumes after the last committed batch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditloom.session import SHUFFLE_PARTITIONS, preferring, get_shuffle_partitions
from creditloom.sources.inputs import get_input_path, read_input
from creditloom.sources.warehouse import Warehouse

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000
_MIN_ROWS_PER_FILE = 10_000

# Use RocksDB because per-loan and per-update state outgrows the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_until_caught_up(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    """Run the streaming query ``name`` until it has processed all currently available data."""
    spark = warehouse.spark
    writer = writer.option("checkpointLocation", warehouse.path(f"_streams/{name}"))
    with preferring(
        spark,
        {
            **_ROCKSDB_STATE_STORE_CONF,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        },
    ):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_to_table(
    stream_df: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's changed rows after each batch, and return the table.

    A batch retried after a crash produces the same rows, so the upsert is idempotent.
    """
    table = warehouse.table(name)

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.upsert(batch_df, keys, batch_no=batch_no)

    run_until_caught_up(
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        name,
    )
    return table.read_or_empty(stream_df.schema)


def append_stream_to_parquet(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet sink with exactly-once semantics, and return the sink's rows."""
    path = warehouse.path(name)
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    run_until_caught_up(writer, warehouse, name)
    return warehouse.spark.read.schema(stream_df.schema).parquet(path)


def replay_input(
    warehouse: Warehouse, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Replay an input table in several micro-batches, copying it only if it has too few files."""
    df = read_input(warehouse.spark, data_dir, name)
    path = get_input_path(data_dir, name)
    files_per_batch = (
        warehouse.spark.read.format("binaryFile").load(path).count() // REPLAY_BATCHES
    )
    if files_per_batch:
        return _read_parquet_stream(warehouse.spark, path, schema, files_per_batch)
    return replay_as_stream(df, warehouse, name, schema)


def replay_as_stream(
    df: DataFrame, warehouse: Warehouse, name: str, schema: str
) -> DataFrame:
    """Replay ``df`` in several micro-batches to backfill a streaming job.

    The files are written once per warehouse and ``name``, so a restart reads the same files.
    """
    table = warehouse.table(f"_replays/{name}")
    version = table.current()
    if version is None:
        target_files = math.ceil(df.count() / REPLAY_BATCHES / _MIN_ROWS_PER_FILE)
        files_per_batch = max(
            1, min(target_files, get_shuffle_partitions(warehouse.spark))
        )
        version = table.replace(
            df.repartition(files_per_batch * REPLAY_BATCHES),
            files_per_batch=files_per_batch,
        )
    path = f"{table.path}/{version.base}"
    return _read_parquet_stream(
        warehouse.spark, path, schema, version.notes["files_per_batch"]
    )


def replay_as_single_batch(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Replay ``df`` as a single micro-batch, for jobs that handle ordering themselves."""
    table = warehouse.table(f"_replays/{name}")
    version = table.current() or table.replace(df)
    return warehouse.spark.readStream.schema(df.schema).parquet(
        f"{table.path}/{version.base}"
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    max_files = min(files_per_batch, MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )
