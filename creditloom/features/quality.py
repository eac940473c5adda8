"""Data quality checks that detect silent data loss in the feature build and downstream stages."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from creditloom.features.build import NUMBER_PARSERS, parsed
from creditloom.functions import encoding
from creditloom.functions.literals import create_literal_df, quoted
from creditloom.functions.measures import sketch_merge_bucket, total
from creditloom.functions.pricing import level_installment
from creditloom.operators.lookup import lookup_join
from creditloom.policy import MSME_PURPOSE
from creditloom.schemas import REQUIRED_COLUMNS
from creditloom.sources.scratch import checkpoint

# Maps each categorical column to its encoder and the values that encode to a positive code.
_CATEGORICAL_ENCODINGS = {
    "grade": (encoding.encode_grade, encoding.GRADE_CODES),
    "home_ownership": (encoding.encode_home_ownership, encoding.HOME_OWNERSHIP_CODES),
    "verification_status": (encoding.encode_verification, encoding.VERIFICATION_CODES),
    "loan_status": (encoding.default_label, encoding.DEFAULT_STATUSES),
    "purpose": (
        lambda purpose: purpose.eqNullSafe(MSME_PURPOSE).cast("int"),
        [MSME_PURPOSE],
    ),
}

# Theta sketches with 2**14 entries are exact up to that count, with 0.8% average error above it.
_THETA_LG_NOM_ENTRIES = 14


def build_schema_report(raw_df: DataFrame) -> DataFrame:
    """Report each column's position and type. Both are null for missing required columns."""
    present = [
        (name, position, data_type, name in REQUIRED_COLUMNS)
        for position, (name, data_type) in enumerate(raw_df.dtypes, start=1)
    ]
    missing = [
        (name, None, None, True)
        for name in REQUIRED_COLUMNS
        if name not in raw_df.columns
    ]
    schema = "column_name string, column_no int, data_type string, is_required boolean"
    return create_literal_df(raw_df.sparkSession, present + missing, schema)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile string columns: null count, exact distinct count, max length and parse failures.

    Values are counted first, so each distinct value is measured and parsed only once.
    """
    string_columns = [
        name for name, data_type in raw_df.dtypes if data_type == "string"
    ]
    name = col("column_name")
    value = col("raw_value")
    columns_by_parser = defaultdict(list)
    for column, parser in NUMBER_PARSERS.items():
        columns_by_parser[parser].append(column)
    parsed_value = coalesce(
        *(
            when(name.isin(columns_by_parser[parser]), parser(value))
            for parser in columns_by_parser
        )
    )
    # Add a placeholder row per column so that all are reported even when the input is empty.
    placeholders = create_literal_df(
        raw_df.sparkSession, zip(string_columns), "column_name string"
    )
    return (
        _value_counts(raw_df, string_columns)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("records").alias("total_rows"),
            total("records", where=value.isNull()).alias("null_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            total("records", where=value.isNotNull() & parsed_value.isNull()).alias(
                "unparsable_rows"
            ),
        )
        .withColumn(
            "unparsable_rows", when(name.isin(*NUMBER_PARSERS), col("unparsable_rows"))
        )
    )


def audit_category_encodings(raw_df: DataFrame) -> DataFrame:
    """Report each category's code, flagging mismatches due only to case or surrounding spaces."""
    name = col("column_name")
    value = col("raw_value")
    codes, loose_matches = [], []
    for column, (encode, known_values) in _CATEGORICAL_ENCODINGS.items():
        known_pattern = "|".join(rf"\Q{text}\E" for text in known_values)
        codes.append(when(name == column, encode(value)))
        loose_matches.append(
            when(name == column, value.rlike(rf"(?i)\A *({known_pattern}) *\z"))
        )
    near_miss = (zeroifnull("code") == 0) & coalesce(*loose_matches, lit(False))
    counts = _value_counts(raw_df, list(_CATEGORICAL_ENCODINGS))
    return counts.withColumn("code", coalesce(*codes)).withColumn(
        "near_miss", near_miss
    )


def with_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Add ``faults``: an array of (``column_name``, ``reason``, ``raw_value``), null if valid."""
    checks = {
        ("id", "missing_id"): expr("id IS NULL"),
        ("id", "repeated_id"): expr("row_no > first_row_no"),
        **{
            (name, "not_a_number"): _is_parse_failure(name, parsed(name))
            for name in NUMBER_PARSERS
        },
        ("grade", "unknown_grade"): _is_parse_failure(
            "grade", encoding.encode_grade(col("grade"))
        ),
    }
    error_flags = {
        f"{column}_{reason}": check for (column, reason), check in checks.items()
    }
    error_arrays_sql = ", ".join(
        f"IF({column}_{reason}, array(struct("
        f"'{column}' AS column_name, '{reason}' AS reason, {column} AS raw_value)), array())"
        for column, reason in checks
    )
    errors_sql = (
        f"IF({' OR '.join(error_flags)}, concat({error_arrays_sql}), NULL) AS faults"
    )
    flagged_df = _join_duplicate_ids(raw_df, "left").withColumns(error_flags)
    return flagged_df.selectExpr(*map(quoted, raw_df.columns), errors_sql)


def explode_validation_errors(quarantined_df: DataFrame) -> DataFrame:
    """Return one row per error recorded by ``with_validation_errors``."""
    errors = quarantined_df.select("row_no", "id", inline("faults"))
    return errors.select("row_no", "column_name", "id", "reason", "raw_value")


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Report each duplicate id, its number of distinct versions and whether their labels conflict.

    Grouping by the full record first distributes a duplicate id's versions across tasks and
    combines exact duplicates before the shuffle.
    """
    data_columns = [quoted(name) for name in raw_df.columns if name != "row_no"]
    versions = (
        _join_duplicate_ids(raw_df, "inner")
        .groupBy(data_columns)
        .agg(
            count("*").alias("records"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )
    label = encoding.default_label(col("loan_status"))
    return versions.groupBy(col("id").alias("loan_id")).agg(
        F.sum("records").alias("records"),
        count("*").alias("versions"),
        F.min("first_row_no").alias("first_row_no"),
        F.max("last_row_no").alias("last_row_no"),
        (F.min(label) < F.max(label)).alias("label_conflict"),
    )


def estimate_distinct_loans(raw_df: DataFrame) -> DataFrame:
    """Count records and estimate distinct loans and borrowers, per purpose and overall.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect it.
    The overall estimate unions the per-purpose sketches to avoid a second scan.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values because the sketch ignores empty strings, which are valid ids.
        return theta_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _THETA_LG_NOM_ENTRIES
        )

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(name, _THETA_LG_NOM_ENTRIES)
        ).alias(name)

    total_placeholder = create_literal_df(
        raw_df.sparkSession, [(True,)], "is_total boolean"
    )
    return (
        raw_df.withColumn("lane", sketch_merge_bucket())
        .groupBy("lane", "purpose")
        .agg(
            count("*").alias("records"),
            build_sketch("id").alias("loans"),
            build_sketch("member_id").alias("borrowers"),
        )
        .withColumn("is_total", expr("explode(array(false, true))"))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("is_total", expr("IF(is_total, NULL, purpose)").alias("purpose"))
        .agg(
            total("records").alias("records"),
            estimate_distinct("loans"),
            estimate_distinct("borrowers"),
        )
    )


def reconcile_stages(
    features: DataFrame, scores: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Find loans dropped before selection, and orphan scores or decisions with no feature row.

    The three tables are unioned and aggregated once by ``loan_id`` to avoid two outer joins.
    """
    combined_df = (
        features.selectExpr("loan_id", "loan_amnt IS NOT NULL AS has_amount")
        .unionByName(
            scores.selectExpr("loan_id", "prob_default IS NOT NULL AS has_score"), True
        )
        .unionByName(decisions.selectExpr("loan_id", "true AS decided"), True)
    )
    # A flag is null when the loan is missing from the corresponding table.
    flags = combined_df.groupBy("loan_id").agg(
        *(F.max(name).alias(name) for name in ("has_amount", "has_score", "decided"))
    )
    checks = {
        "no_amount": "NOT has_amount",
        "no_score_row": "has_amount IS NOT NULL AND has_score IS NULL",
        "null_score": "has_amount IS NOT NULL AND NOT has_score",
        "orphan_score": "has_amount IS NULL AND has_score IS NOT NULL",
        "orphan_decision": "has_amount IS NULL AND decided",
    }
    problems = array(
        *(when(expr(condition), name) for name, condition in checks.items())
    )
    return flags.select("loan_id", explode(problems).alias("problem")).filter(
        "problem IS NOT NULL"
    )


def find_installment_mismatches(
    features: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Find loans whose installment deviates from the level payment beyond a relative ``tolerance``.

    ``interest_error`` is positive where the loan's expected interest is overstated.
    """
    due_installment = level_installment(
        col("loan_amnt"), col("int_rate"), col("term_months")
    )
    deviation = col("installment") - col("due_installment")
    return (
        features.filter("loan_amnt > 0 AND term_months > 0 AND int_rate >= 0")
        .withColumn("due_installment", due_installment)
        .filter(F.abs(deviation) > col("due_installment") * tolerance)
        .select(
            "loan_id",
            "installment",
            "due_installment",
            (deviation * col("term_months")).alias("interest_error"),
        )
    )


def _join_duplicate_ids(raw_df: DataFrame, how: str) -> DataFrame:
    """Join each duplicate id's ``first_row_no`` onto its records.

    A window over ``id`` would cause skew by sending all of a loan's duplicates to one task, and
    would needlessly shuffle the many loans that appear only once.
    """
    duplicate_ids = checkpoint(
        raw_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("row_no").alias("first_row_no"), count("*").alias("records"))
        .filter("records > 1")
        .drop("records")
    )
    return lookup_join(
        raw_df,
        duplicate_ids,
        ["id"],
        table_rows=duplicate_ids.count(),
        spread_by="row_no",
        how=how,
    )


def _value_counts(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    unpivoted_df = raw_df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "raw_value"
    )
    return unpivoted_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("records")
    )


def _is_parse_failure(column: str, parsed_value: Column) -> Column:
    return col(column).isNotNull() & parsed_value.isNull()
