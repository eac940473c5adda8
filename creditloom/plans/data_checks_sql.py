"""DuckDB reference queries for the jobs in ``data_checks``."""

from creditloom.plans import shared_sql as sql

RAW_SCHEMA = """
WITH required AS (
    SELECT unnest(['id', 'loan_amnt', 'term', 'int_rate', 'installment', 'grade', 'emp_length',
                   'home_ownership', 'annual_inc', 'verification_status', 'loan_status', 'purpose',
                   'dti', 'delinq_2yrs', 'pub_rec', 'revol_util']) AS column_name, true AS needed),
stored AS (SELECT * FROM information_schema.columns WHERE table_name = 'raw_loan_data')
SELECT column_name, ordinal_position::INTEGER AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       coalesce(needed, false) AS is_required
FROM stored FULL JOIN required USING (column_name)"""

_UNPARSABLE = {
    name: f"count({name}) - count({value})"
    for name, value in sql.PARSED_COLUMNS.items()
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INTEGER AS max_length,
           ({_UNPARSABLE.get(name, "NULL")})::BIGINT AS unparsable_rows
    FROM raw_loan_data""" for name in sql.TEXT_COLUMNS)

_PARSE_FAILURES = " UNION ALL ".join(
    f"""
    SELECT row_no, '{name}', id, 'not_a_number', {name} FROM raw_loan_data
    WHERE {name} IS NOT NULL AND {value} IS NULL"""
    for name, value in sql.PARSED_COLUMNS.items()
)

RAW_VALIDATION_ERRORS = f"""
SELECT row_no, 'id' AS column_name, id,
       CASE WHEN id IS NULL THEN 'missing_id' ELSE 'repeated_id' END AS reason, id AS raw_value
FROM raw_loan_data QUALIFY id IS NULL OR row_no > min(row_no) OVER (PARTITION BY id)
UNION ALL {_PARSE_FAILURES}
UNION ALL
SELECT row_no, 'grade', id, 'unknown_grade', grade FROM raw_loan_data
WHERE grade NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')"""

DUPLICATE_IDS = f"""
SELECT id AS loan_id, count(*) AS records,
       count(DISTINCT [{", ".join(sql.TEXT_COLUMNS)}]) AS versions,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       count(DISTINCT {sql.IS_DEFAULT}) = 2 AS label_conflict
FROM raw_loan_data WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

_CATEGORICAL_ENCODINGS = {
    "grade": (sql.GRADE_NUM, "'a', 'b', 'c', 'd', 'e', 'f', 'g'"),
    "home_ownership": (sql.HOME_OWNERSHIP_NUM, "'mortgage', 'own', 'rent'"),
    "verification_status": (sql.VERIFICATION_NUM, "'verified', 'source verified'"),
    "loan_status": (
        sql.IS_DEFAULT,
        "'charged off', 'default', 'late (31-120 days)', "
        "'does not meet the credit policy. status:charged off'",
    ),
    "purpose": (f"{sql.IS_MSME}::INTEGER", "'small_business'"),
}

CATEGORY_ENCODING_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS records, {code} AS code,
           coalesce(coalesce({code}, 0) = 0 AND strlen({name}) = length({name})
                    AND lower(trim({name}, ' ')) IN ({known_values}), false) AS near_miss
    FROM raw_loan_data GROUP BY {name}"""
    for name, (code, known_values) in _CATEGORICAL_ENCODINGS.items()
)

STAGE_DISCREPANCIES = """
SELECT loan_id, 'no_amount' AS problem FROM booked_loans WHERE loan_amnt IS NULL
UNION ALL SELECT loan_id, 'no_score_row' FROM booked_loans ANTI JOIN loan_scores USING (loan_id)
UNION ALL SELECT loan_id, 'null_score' FROM booked_loans JOIN loan_scores USING (loan_id)
          WHERE prob_default IS NULL
UNION ALL SELECT loan_id, 'orphan_score' FROM loan_scores ANTI JOIN booked_loans USING (loan_id)
UNION ALL SELECT DISTINCT loan_id, 'orphan_decision'
          FROM past_decisions ANTI JOIN booked_loans USING (loan_id)"""

INSTALLMENT_MISMATCHES = """
SELECT loan_id, installment, due_installment,
       (installment - due_installment) * term_months AS interest_error
FROM (SELECT *, int_rate / 1200 AS r,
             CASE WHEN r = 0 THEN loan_amnt / term_months
                  ELSE loan_amnt * r / (1 - pow(1 + r, -term_months)) END AS due_installment
      FROM booked_loans WHERE loan_amnt > 0 AND term_months > 0 AND int_rate >= 0)
WHERE abs(installment - due_installment) > 0.01 * due_installment"""
