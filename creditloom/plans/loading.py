"""Jobs for data ingestion and incremental table updates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.features.updates import get_latest_features, with_merge_action
from creditloom.model.scorecard import load_latest_scorecard, with_scores
from creditloom.plans import stages
from creditloom.plans.common import restore_source_files
from creditloom.schemas import EXPORT_COLUMNS
from creditloom.sources.csv_files import OVERLONG_RECORD
from creditloom.sources.inputs import read_input
from creditloom.sources.scratch import cached
from creditloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_loan_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV files into the raw table as strings, rejecting records with extra fields."""
    warehouse = Warehouse(spark, output)
    raw = stages.store_raw(
        warehouse, restore_source_files(warehouse, data_dir), EXPORT_COLUMNS
    )
    return raw.select(*EXPORT_COLUMNS)


def rejected_csv_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV files and list rejected records by file, to send back to the exporter."""
    warehouse = Warehouse(spark, output)
    stages.store_raw(
        warehouse, restore_source_files(warehouse, data_dir), EXPORT_COLUMNS
    )
    return warehouse.read(stages.REJECTS).select("file_name", "id", OVERLONG_RECORD)


def build_loan_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate the raw records and write the feature table, one row per loan."""
    raw = read_input(spark, data_dir, "raw_loan_data")
    return stages.store_features(Warehouse(spark, output), raw, ["row_no"])


def upsert_loan_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each loan's latest update into the feature table, seeded from the booked loans."""
    table = Warehouse(spark, output).table("merged_loan_features")
    if table.current() is None:
        booked_loans = read_input(spark, data_dir, "booked_loans")
        table.replace(booked_loans.withColumn("merge_action", lit("kept")))
    updates = read_input(spark, data_dir, "loan_updates")
    with cached(
        with_merge_action(get_latest_features(updates), table.read())
    ) as changes:
        counts = {"inserted": 0, "updated": 0}
        counts.update(changes.groupBy("merge_action").count().collect())
        counts["ignored"] = updates.count() - sum(counts.values())
        merged_version = table.upsert(changes, ["loan_id"], **counts)
    log.info(
        "updates: %(inserted)d inserted, %(updated)d updated, %(ignored)d ignored",
        counts,
    )
    return table.read(merged_version)


def rescore_updated_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score only new and updated loans with the latest scorecard, and upsert the scores."""
    model_id, scorecard = load_latest_scorecard(
        read_input(spark, data_dir, "saved_models")
    )
    table = Warehouse(spark, output).table("merged_loan_scores")
    if table.current() is None:
        scores = read_input(spark, data_dir, "loan_scores")
        table.replace(scores.withColumn("model_id", lit(None).cast("bigint")))
    updated_loans = get_latest_features(read_input(spark, data_dir, "loan_updates"))
    rescored = with_scores(updated_loans, scorecard).withColumn(
        "model_id", lit(model_id)
    )
    return table.read(table.upsert(rescored, ["loan_id"], model_id=model_id))
