"""Data quality jobs that validate the raw table and reconcile the stored pipeline stages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import quality
from creditloom.sources.inputs import ensure_min_partitions, read_input
from creditloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw table's schema and any missing columns that the feature build requires."""
    return quality.build_schema_report(read_input(spark, data_dir, "raw_loan_data"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw text column: nulls, distinct values, length and unparsable numbers."""
    return quality.profile_columns(read_input(spark, data_dir, "raw_loan_data"))


def quarantine_raw_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid raw records to separate tables and return the validation errors."""
    raw = read_input(spark, data_dir, "raw_loan_data")
    warehouse = Warehouse(spark, output)
    accepted = warehouse.table("sound_raw_loans")
    quarantine = warehouse.table("quarantine")
    validated = quality.with_validation_errors(ensure_min_partitions(raw))
    valid_draft, invalid_draft = accepted.draft_with_rejects(
        validated, "faults", quarantine
    )
    counts = {
        "read": raw.count(),
        "sound": accepted.read(valid_draft).count(),
        "faulty": quarantine.read(invalid_draft).count(),
    }
    if counts["sound"] + counts["faulty"] != counts["read"]:
        raise RuntimeError(f"the sound and the faulty rows do not add up: {counts}")
    log.info(
        "of %(read)d rows, %(sound)d are sound and %(faulty)d are quarantined", counts
    )
    accepted.publish(valid_draft, **counts)
    return quality.explode_validation_errors(
        quarantine.read(quarantine.publish(invalid_draft, **counts))
    )


def repeated_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan ids and report whether deduplication would drop a conflicting version."""
    return quality.find_duplicate_ids(read_input(spark, data_dir, "raw_loan_data"))


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw category value is encoded, and flag case or whitespace mismatches."""
    return quality.audit_category_encodings(
        read_input(spark, data_dir, "raw_loan_data")
    )


def approx_distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct loans and borrowers in the raw table."""
    return quality.estimate_distinct_loans(read_input(spark, data_dir, "raw_loan_data"))


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans dropped before selection, and orphaned scores or decisions."""
    return quality.reconcile_stages(
        read_input(spark, data_dir, "booked_loans"),
        read_input(spark, data_dir, "loan_scores"),
        read_input(spark, data_dir, "past_decisions"),
    )


def installment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked loans whose installment is inconsistent with their amount, rate and term."""
    return quality.find_installment_mismatches(
        read_input(spark, data_dir, "booked_loans")
    )
