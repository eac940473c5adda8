"""Read source CSV files as string columns, and restore them from a record archive."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_csv,
    isnull,
    lit,
    rtrim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from creditloom.functions.literals import typed_literal, quoted
from creditloom.session import get_shuffle_partitions
from creditloom.sources.csv_records import (
    count_fields,
    assemble_records,
    assert_well_formed,
    normalize_quotes,
    with_split_metadata,
)
from creditloom.sources.files import Folder
from creditloom.sources.inputs import MissingTableError

# Strings that exporters write for a missing value.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Columns that identify a record's source location. Sorting by them restores the input order.
RECORD_ORDER_COLUMNS = ("file_name", "piece", "position")

# Column holding the raw text of a record with more fields than the header; null otherwise.
OVERLONG_RECORD = "overlong_record"

MIN_RECORDS_PER_PIECE = 2_000
MAX_RECORDS_PER_PIECE = 500_000

# RFC 4180: quotes in a quoted field are doubled, and there is no other escape character.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": "1000000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": OVERLONG_RECORD,
}
_HEADER_OPTIONS = {
    **_CSV_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "recursiveFileLookup": "true",
}
# Partition schemas of restored files, keyed by the top-level partition column.
_PARTITION_SCHEMAS = {
    "file_name": "file_name string, piece bigint",
    "wave": "wave int, file_name string, piece bigint",
}


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file or folder as strings, plus ``RECORD_ORDER_COLUMNS`` and ``OVERLONG_RECORD``.

    Missing-value markers become null, short records are padded with nulls and empty records are
    skipped. If ``columns`` is omitted, names are inferred from a header. A mismatched header or an
    unterminated quote fails the read. Files are parsed in parallel even with multiline fields.
    This takes two scans and fails if their file splits differ; see ``pin_file_splits``.
    """
    columns = columns or _read_header(spark, path)
    return parse_lines(_read_lines(spark, spark.read, path), columns)


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines from files arriving in ``landing_dir``. Micro-batches contain whole files."""
    return _read_lines(spark, spark.readStream, landing_dir)


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse a batch from ``stream_lines`` into the same format as ``read_csv``."""
    record_text = col("record")
    is_first = col("position") == 0
    records = assemble_records(lines).withColumn(
        "record", rtrim(record_text, lit("\r"))
    )
    fields = from_csv(
        normalize_quotes(record_text), _build_string_schema(columns), _CSV_OPTIONS
    )
    # The parser also flags short records as corrupt, so check the field count.
    is_overlong = col("fields")[OVERLONG_RECORD].isNotNull() & (
        count_fields(record_text) > len(columns)
    )
    parsed = (
        records.filter(is_first | (record_text != ""))
        .withColumn("fields", explode(array(fields)))
        .select(
            *(f"fields.{quoted(name)}" for name in columns),
            when(is_overlong, record_text).alias(OVERLONG_RECORD),
            *RECORD_ORDER_COLUMNS,
        )
    )
    # Spark names columns with an empty header by position (_c0, _c1, ...).
    header_names = (
        coalesce(quoted(name), lit(f"_c{i}")) for i, name in enumerate(columns)
    )
    header_matches = array(*header_names) == typed_literal(columns, "array<string>")
    header_matches &= isnull(OVERLONG_RECORD)
    is_header = when(is_first, assert_well_formed(header_matches, "another header"))
    return _normalize_missing_values(parsed.filter(is_header.isNull()), columns)


def restore_csv_files(records: DataFrame, output_dir: str) -> None:
    """Write an archive of (``file_name``, ``record_no``, ``record_text``) as CSV files.

    File sizes can be heavily skewed, so each file is split into bounded chunks that all start with
    its header (record 0): ``<output_dir>/file_name=<name>/piece=<n>/``. The chunks are written and
    later parsed in parallel. ``output_dir`` must not already exist.
    """
    target_size = records.count() // (4 * get_shuffle_partitions(records.sparkSession))
    chunk_size = min(max(target_size, MIN_RECORDS_PER_PIECE), MAX_RECORDS_PER_PIECE)
    chunked_records = records.withColumn("piece", expr(f"record_no DIV {chunk_size}"))
    headerless_chunks = (
        chunked_records.filter("piece > 0").select("file_name", "piece").distinct()
    )
    repeated_headers = records.filter("record_no = 0").join(
        headerless_chunks, "file_name"
    )
    (
        chunked_records.unionByName(repeated_headers)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "record_no")
        .drop("record_no")
        .write.partitionBy("file_name", "piece")
        .text(output_dir)
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    try:
        return spark.read.options(**_HEADER_OPTIONS).csv(path).columns
    except AnalysisException as error:
        raise MissingTableError(f"cannot read a CSV header at {path}") from error


def _build_string_schema(columns: Sequence[str]) -> str:
    if conflicts := sorted(set(columns) & {*RECORD_ORDER_COLUMNS, OVERLONG_RECORD}):
        raise ValueError(f"these column names are reserved: {', '.join(conflicts)}")
    return ", ".join(f"{quoted(name)} string" for name in (*columns, OVERLONG_RECORD))


def _read_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read plain files or restored chunks, with the ``file_name`` and ``piece`` of each line."""
    reader = reader.format("text").option("lineSep", "\n")
    for partition_column, partition_schema in _PARTITION_SCHEMAS.items():
        if Folder(spark, path).last_name(f"{partition_column}=*"):
            return with_split_metadata(
                reader.schema(f"line string, {partition_schema}").load(path)
            )
    source_columns = {
        "file_name": expr("url_decode(replace(_metadata.file_name, '+', '%2B'))"),
        "piece": lit(0).cast("bigint"),
    }
    return with_split_metadata(reader.schema("line string").load(path)).withColumns(
        source_columns
    )


def _normalize_missing_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_VALUE_MARKERS)
    cleaned_columns = {
        name: expr(f"IF({quoted(name)} IN ({markers}), NULL, {quoted(name)})")
        for name in columns
    }
    return records.withColumns(cleaned_columns)
