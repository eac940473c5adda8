"""Process the loan update feed, whose full-record updates may arrive late or be duplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, struct, when

from creditloom.features.build import to_features
from creditloom.functions.encoding import default_label
from creditloom.operators.ordered import OrderedRows, order_rows
from creditloom.schemas import REQUIRED_COLUMNS


def get_latest_features(updates: DataFrame) -> DataFrame:
    """Return the features and ``update_id`` of each loan's latest update (batch or streaming).

    The latest update has the greatest ``changed_at`` (nulls sort first), with ties broken by the
    greatest ``update_id``. Updates with a null ``id`` are ignored.
    """
    latest = F.max(struct("changed_at", "update_id", *REQUIRED_COLUMNS))
    latest_updates = (
        updates.filter("id IS NOT NULL").groupBy("id").agg(latest.alias("latest"))
    )
    return to_features(latest_updates.select("latest.*"), keep=["update_id"])


def with_merge_action(changes: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``merge_action``: 'updated' if the loan exists in ``target_df``, else 'inserted'."""
    existing_loans = target_df.select("loan_id", lit("updated").alias("merge_action"))
    return changes.join(existing_loans, "loan_id", "left").fillna(
        {"merge_action": "inserted"}
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a loan's updates with the same status."""
    starts_period = expr(
        "int(previous IS NULL OR NOT previous.loan_status <=> loan_status)"
    )
    numbered_updates = (
        _order_status_updates(updates)
        .with_column("begins", starts_period)
        .with_running_totals("begins")
    )
    # Each update belongs to one status period. If it starts one, it also closes the previous one.
    affected_periods = expr("sequence(running_begins - begins, running_begins)")
    is_in_period = expr("spell_no = running_begins")
    periods = (
        numbered_updates.rows()
        .withColumn("spell_no", explode(affected_periods))
        .filter("spell_no > 0")
        .groupBy(
            col("id").alias("loan_id"),
            col("spell_no").cast("int").alias("spell_no"),
            when(is_in_period, col("loan_status"))
            .otherwise(col("previous.loan_status"))
            .alias("loan_status"),
        )
        .agg(
            F.min(when(is_in_period, col("changed_at"))).alias("valid_from"),
            F.min(when(~is_in_period, col("changed_at"))).alias("valid_to"),
            count_if(is_in_period).alias("updates"),
        )
    )
    return periods.select(
        "loan_id",
        "spell_no",
        "loan_status",
        default_label(col("loan_status")).alias("is_default"),
        "valid_from",
        "valid_to",
        "updates",
    )


def compute_roll_rates(updates: DataFrame) -> DataFrame:
    """Compute each status transition's count and its share of all transitions from that status."""
    transitions = (
        _order_status_updates(updates.filter("loan_status IS NOT NULL"))
        .rows()
        .filter("previous IS NOT NULL")
        .groupBy(
            col("previous.loan_status").alias("from_status"),
            col("loan_status").alias("to_status"),
        )
        .agg(count("*").alias("moves"))
    )
    from_status_total = F.sum("moves").over(Window.partitionBy("from_status"))
    return transitions.withColumn("roll_rate", col("moves") / from_status_total)


def _order_status_updates(updates: DataFrame) -> OrderedRows:
    """Deduplicate and order each loan's timestamped updates, and attach the previous status."""
    valid_updates = updates.filter("id IS NOT NULL AND changed_at IS NOT NULL")
    distinct_updates = valid_updates.select(
        "id", "changed_at", "update_id", "loan_status"
    ).distinct()
    return order_rows(
        distinct_updates, ["changed_at", "update_id"], ["id"]
    ).with_previous("loan_status")
