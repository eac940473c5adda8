"""DuckDB reference queries for the jobs in ``modelling`` that do not fit a model."""

from creditloom.plans import shared_sql as sql

PURPOSE_INDICATORS = """
WITH indicators AS (
    SELECT purpose, 'purpose_' || purpose AS indicator_name,
           (row_number() OVER (ORDER BY purpose) - 1)::INTEGER AS indicator_no
    FROM (SELECT DISTINCT purpose FROM booked_loans WHERE purpose IS NOT NULL)
    QUALIFY indicator_no > 0)
SELECT loan_id, indicator_name, indicator_no,
       (SELECT count(*) FROM indicators)::INTEGER AS indicator_count
FROM booked_loans LEFT JOIN indicators USING (purpose)"""

_MEDIANS = {
    n: f"(SELECT median({n}::DOUBLE) FROM booked_loans)" for n in sql.NUMERIC_FEATURES
}

IMPUTED_FEATURES = f"""
SELECT loan_id,
       {", ".join(f"coalesce({name}, {median}) AS {name}" for name, median in _MEDIANS.items())},
       {" + ".join(f"({n} IS NULL AND {m} IS NOT NULL)::INTEGER" for n, m in _MEDIANS.items())}
           AS filled_values
FROM booked_loans"""
