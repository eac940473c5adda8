"""Incrementally ingest CSV files from a landing directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.functions.literals import quoted
from creditloom.sources.csv_files import OVERLONG_RECORD, parse_lines, stream_lines
from creditloom.sources.scratch import cached
from creditloom.sources.warehouse import Warehouse
from creditloom.streaming.running import run_until_caught_up

LANDED_RECORDS_TABLE = "landed_loan_records"
LANDED_REJECTS_TABLE = "landed_rejected_records"


def ingest_landed_files(
    landing_dir: str, columns: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    """Ingest new files from ``landing_dir`` and return all records loaded so far.

    Files are split and parsed as in ``read_csv``. Overlong records go to a separate rejects table.
    Each table records its last committed batch number, so retries after a crash are idempotent.
    """

    def ingest_batch(lines: DataFrame, batch_no: int) -> None:
        with cached(parse_lines(lines, columns)) as records:
            is_valid = col(OVERLONG_RECORD).isNull()
            valid_df = records.filter(is_valid).drop(OVERLONG_RECORD)
            for name, df in {
                LANDED_REJECTS_TABLE: records.filter(~is_valid),
                LANDED_RECORDS_TABLE: valid_df,
            }.items():
                version = warehouse.table(name).current()
                if version is None or version.notes["batch_no"] < batch_no:
                    warehouse.table(name).append(df, batch_no=batch_no)

    run_until_caught_up(
        stream_lines(warehouse.spark, landing_dir).writeStream.foreachBatch(
            ingest_batch
        ),
        warehouse,
        LANDED_RECORDS_TABLE,
    )
    quoted_columns = [quoted(name) for name in (*columns, "file_name")]
    return warehouse.table(LANDED_RECORDS_TABLE).read_or_empty(
        ", ".join(f"{n} string" for n in quoted_columns)
    )[quoted_columns]
