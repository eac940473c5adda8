"""Read-only diagnostic checks on the tables written by a pipeline run."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.features.quality import build_schema_report
from creditloom.features.statistics import count_by_label, count_by_purpose
from creditloom.functions.literals import create_literal_df
from creditloom.plans import stages
from creditloom.plans.common import restore_source_files
from creditloom.plans.end_to_end import PortfolioPipeline
from creditloom.policy import DEFAULT_POLICY, Policy
from creditloom.schemas import EXPORT_COLUMNS
from creditloom.selection.candidates import build_candidates, assess_msme_feasibility
from creditloom.sources.csv_files import RECORD_ORDER_COLUMNS
from creditloom.sources.warehouse import Warehouse

CHECKS = ("schema", "defaults", "purposes", "feasibility")
# The small-business (MSME) purpose, including spelling variants known to occur in exports.
WIDE_MSME_PURPOSES = ("small_business", "Small_Business", "small_business ")

_FINDING_SCHEMA = "check_name string, item string, data_type string, value double"
_FEASIBILITY_METRICS = (
    "candidates",
    "total_capital",
    "msme_capital",
    "required_capital",
    "shortfall",
    "suggested_floor",
)


@dataclass(frozen=True)
class Diagnostics:
    """Runs the diagnostic ``CHECKS`` against a warehouse.

    Each check requires only the tables it reads, and reports a missing table by name.
    """

    warehouse: Warehouse
    policy: Policy = DEFAULT_POLICY

    def run(self, checks: Sequence[str] = CHECKS) -> DataFrame:
        """Return one row per ``check_name`` and ``item``, with a ``data_type`` or a ``value``."""
        if unknown := sorted(set(checks) - set(CHECKS)):
            raise ValueError(
                f"unknown checks {unknown}; the checks are {', '.join(CHECKS)}"
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (
                self._findings(check).withColumn("check_name", lit(check))
                for check in checks
            ),
            create_literal_df(self.warehouse.spark, [], _FINDING_SCHEMA),
        )

    def _findings(self, check: str) -> DataFrame:
        read = self.warehouse.read
        if check == "schema":
            schema_df = build_schema_report(
                read(stages.RAW).drop(*RECORD_ORDER_COLUMNS)
            )
            return schema_df.selectExpr("column_name AS item", "data_type")
        features = read(stages.FEATURES)
        if check == "defaults":
            label_counts = count_by_label(features)
            return label_counts.selectExpr(
                "string(is_default) AS item", "loans AS value"
            )
        if check == "purposes":
            return count_by_purpose(features).toDF("item", "value")
        report = assess_msme_feasibility(
            build_candidates(features, read(stages.PREDICTIONS)), self.policy
        )
        metrics = report.select(
            [col(name).cast("double") for name in _FEASIBILITY_METRICS]
        )
        return metrics.unpivot([], None, "item", "value")


def diagnose_stored_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the raw, feature and prediction tables if missing or stale, then run diagnostics.

    The MSME feasibility check runs again as 'feasibility_wide', including spelling variants.
    """
    warehouse = Warehouse(spark, output)
    csv_path = restore_source_files(warehouse, data_dir)
    PortfolioPipeline(csv_path, warehouse, policy, EXPORT_COLUMNS).resume(
        through="train"
    )
    wide_checks = Diagnostics(
        warehouse, replace(policy, msme_purposes=WIDE_MSME_PURPOSES)
    )
    wide_df = wide_checks.run(["feasibility"]).withColumn(
        "check_name", lit("feasibility_wide")
    )
    return Diagnostics(warehouse, policy).run().union(wide_df)
