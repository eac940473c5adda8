"""DuckDB reference queries for the output of the ``streams`` jobs after all input is processed."""

from creditloom.plans import shared_sql as sql

LATEST_FEATURES = f"SELECT * FROM {sql.LATEST_FEATURES}"

SCORED_UPDATES = f"""
WITH features AS (
    SELECT DISTINCT update_id, {sql.FEATURE_COLUMNS} FROM loan_updates WHERE id IS NOT NULL)
SELECT update_id, loan_id, prob_default, {sql.ADJUSTED_PD} AS adjusted_pd, {sql.PROFIT} AS profit
FROM (SELECT update_id, loan_id, purpose, expected_interest, {sql.PROBABILITY} AS prob_default
      FROM features, {sql.LATEST_MODEL} GROUP BY 1, 2, 3, 4)"""

DAILY_DEFAULTS = f"""
SELECT changed_at::DATE AS change_date, count(*) AS updates,
       sum({sql.IS_DEFAULT})::BIGINT AS default_updates, avg({sql.IS_DEFAULT}) AS default_share,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT * FROM loan_updates WHERE id IS NOT NULL AND changed_at IS NOT NULL)
GROUP BY 1"""

DEFAULT_ALERTS = f"""
WITH reports AS (
    SELECT id AS loan_id, update_id, changed_at::DATE AS default_date FROM loan_updates
    WHERE changed_at IS NOT NULL AND {sql.IS_DEFAULT} = 1
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at, update_id) = 1)
SELECT run_id, loan_id, update_id, default_date, loan_amnt * {sql.RETAINED_RISK_SHARE} AS retained_amount
FROM past_decisions JOIN reports USING (loan_id) WHERE approved = 1"""

LIMIT_USAGE = f"""
SELECT run_id, evaluated, deployed, capital_at_risk, msme_capital,
       deployed <= 5e7 + 1e-6 AND capital_at_risk <= 0.10 * deployed + 1e-6
           AND msme_capital >= 0.015 * deployed - 1e-6 AS within_limits
FROM {sql.RUN_TOTALS}"""
