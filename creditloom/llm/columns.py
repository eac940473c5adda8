"""Column expressions and helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROWS_PER_CHUNK = 256
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def content_hash() -> Column:
    """Return the text's 32-byte SHA-256 digest. Rows with the same hash have the same text."""
    return unhex(sha2(text_bytes(), 256))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = {
        name: col(temp_col)[name] for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB for the rest of the session, unless a limit is already set.

    Spark's default suits short rows. With full documents, its buffers use hundreds of megabytes of
    off-heap executor memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def make_struct_udf(
    fn_factory: Callable[[], Callable[..., tuple]], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps one column to a struct with the given DDL ``schema``.

    Each task calls ``fn_factory`` once to build the function that maps a value to a tuple. Batches
    are processed in chunks to limit how many rows exist as Python objects at a time.
    """
    configure_arrow_batch_size(SparkSession.active())
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = fn_factory()
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_CHUNK):
                values = batch.slice(offset, _ROWS_PER_CHUNK).to_numpy(
                    zero_copy_only=False
                )
                yield pa.array([row_fn(value) for value in values], arrow_type)

    return arrow_udf(process_batches, struct_type)


def apply_text_udf(
    fn_factory: Callable[[], Callable[[str], tuple]], schema: str, text: Column
) -> Column:
    """Apply ``make_struct_udf`` to ``text``, treating null as empty and invalid UTF-8 as U+FFFD."""
    return make_struct_udf(fn_factory, schema)(
        make_valid_utf8(coalesce(text.cast("string"), lit("")))
    )
