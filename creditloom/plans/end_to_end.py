"""Resumable end-to-end pipeline, from CSV ingestion to portfolio selection and the dashboard."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from creditloom.plans import stages
from creditloom.plans.common import restore_source_files
from creditloom.policy import DEFAULT_POLICY, Policy
from creditloom.schemas import EXPORT_COLUMNS
from creditloom.selection.candidates import build_candidates
from creditloom.sources.csv_files import RECORD_ORDER_COLUMNS
from creditloom.sources.files import fingerprint
from creditloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stages in execution order. A stage is complete once the table it maps to is published.
STAGES = {
    "ingest": stages.RAW,
    "features": stages.FEATURES,
    "train": stages.PREDICTIONS,
    "select": stages.RESULTS,
    "dashboard": stages.HEADLINE,
}


@dataclass(frozen=True)
class PortfolioPipeline:
    """End-to-end pipeline. Stages share data only through tables, so each can run independently.

    Attributes:
        csv_path: path to the source CSV file or directory.
        warehouse: the warehouse that stores the tables.
        policy: the portfolio selection constraints.
        columns: the expected header of every file; defaults to the first file's header.
    """

    csv_path: str
    warehouse: Warehouse
    policy: Policy
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        missing = [
            name
            for name in ("csv_path", "warehouse", "policy")
            if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")

    def resume(self, through: str = "dashboard") -> list[str]:
        """Run stages whose output is missing or whose inputs changed, and return their names."""
        executed_stages = []
        for stage, table in STAGES.items():
            version = self.warehouse.table(table).current()
            inputs = self._inputs(stage)
            if version and version.notes.get("built_from") == inputs:
                log.info("stage %s is up to date: %s", stage, version.notes)
            else:
                self._run(stage, built_from=inputs)
                executed_stages.append(stage)
            if stage == through:
                break
        return executed_stages

    def run_stage(self, stage: str) -> None:
        """Run one of the ``STAGES`` on the stored output of its upstream stages."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        self._run(stage, built_from=self._inputs(stage))

    def report(self) -> DataFrame:
        """Return a single row of table row counts and metrics for the stored selection."""
        warehouse = self.warehouse
        selection_metadata = warehouse.table(stages.RESULTS).require().notes

        def bigint_literal(name: str, value: int) -> Column:
            return lit(value).cast("bigint").alias(name)

        return warehouse.read(stages.FEATURES).agg(
            bigint_literal(
                "raw_rows", warehouse.table(stages.RAW).require().notes["rows"]
            ),
            count("*").alias("feature_rows"),
            bigint_literal("scored_rows", warehouse.read(stages.PREDICTIONS).count()),
            count_if(col("is_default") == 1).alias("defaults"),
            *(
                bigint_literal(name, selection_metadata[name])
                for name in ("evaluated", "approved_loans")
            ),
            *(
                lit(selection_metadata[name]).alias(name)
                for name in ("deployed", "profit", "weighted_risk", "msme_share")
            ),
        )

    def _run(self, stage: str, **notes: Any) -> None:
        warehouse = self.warehouse
        read = self.warehouse.read
        if stage == "ingest":
            stages.store_raw(warehouse, self.csv_path, self.columns, **notes)
        elif stage == "features":
            stages.store_features(
                warehouse, read(stages.RAW), RECORD_ORDER_COLUMNS, **notes
            )
        elif stage == "train":
            stages.store_predictions(warehouse, read(stages.FEATURES), **notes)
        elif stage == "select":
            candidates = build_candidates(
                read(stages.FEATURES), read(stages.PREDICTIONS)
            )
            stages.store_selection(warehouse, candidates, self.policy, **notes)
        else:
            # Build the dashboard with the same policy that produced the stored selection.
            policy = Policy(**warehouse.table(stages.RESULTS).require().notes["policy"])
            stages.store_dashboard(
                warehouse, read(stages.RESULTS), policy, by=(), **notes
            )

    def _inputs(self, stage: str) -> dict[str, Any]:
        """Return a serialisable description of a stage's inputs, used for change detection."""

        def get_versions(*names: str) -> dict[str, int]:
            return {name: self.warehouse.table(name).require().number for name in names}

        if stage == "ingest":
            return {"files": fingerprint(self.warehouse.spark, self.csv_path)}
        if stage == "features":
            return get_versions(stages.RAW)
        if stage == "train":
            return get_versions(stages.FEATURES)
        if stage == "select":
            policy = asdict(self.policy) | {
                "msme_purposes": list(self.policy.msme_purposes)
            }
            return get_versions(stages.FEATURES, stages.PREDICTIONS) | {
                "policy": policy
            }
        return get_versions(stages.RESULTS)


def csv_to_portfolio(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the full pipeline on the archived source CSV files and return a one-row summary."""
    warehouse = Warehouse(spark, output)
    csv_path = restore_source_files(warehouse, data_dir)
    pipeline = PortfolioPipeline(csv_path, warehouse, policy, columns=EXPORT_COLUMNS)
    pipeline.resume()
    return pipeline.report()
