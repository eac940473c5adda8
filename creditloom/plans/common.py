"""Input helpers shared by several job modules."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.selection.candidates import build_candidates
from creditloom.sources.csv_files import restore_csv_files
from creditloom.sources.files import Folder, fingerprint
from creditloom.sources.inputs import get_input_path, read_input
from creditloom.sources.scratch import make_unique_name
from creditloom.sources.warehouse import Warehouse


def restore_source_files(warehouse: Warehouse, data_dir: str) -> str:
    """Restore the archived CSV records as files in the warehouse and return their directory.

    A completed copy of the same archive is reused if one exists, so a restart sees the same files
    as the previous run.
    """
    spark = warehouse.spark
    archive_table = "loan_csv_records"
    records = read_input(spark, data_dir, archive_table)
    deliveries_dir = Folder(spark, warehouse.path("deliveries"))
    archive_fingerprint = fingerprint(spark, get_input_path(data_dir, archive_table))
    for name in deliveries_dir.names(f"{archive_fingerprint}-*"):
        if deliveries_dir.names(f"{name}/_SUCCESS"):
            return f"{deliveries_dir.path}/{name}"
    output_dir = f"{deliveries_dir.path}/{make_unique_name(archive_fingerprint)}"
    restore_csv_files(records, output_dir)
    return output_dir


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booked loans that have an amount and a stored score."""
    booked_loans = read_input(spark, data_dir, "booked_loans")
    return build_candidates(booked_loans, read_input(spark, data_dir, "loan_scores"))
