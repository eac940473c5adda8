"""DuckDB reference queries for the jobs in ``reporting``."""

from creditloom.plans import shared_sql as sql

HEADLINE = f"""
SELECT run_id, deployed, shown_profit AS profit, weighted_risk, approval * 100 AS approval_pct,
       {sql.format_rupees("deployed", 0)} || ' / ₹5,00,00,000' AS capital_text,
       {sql.format_rupees("shown_profit", 0)} AS profit_text, {sql.percent("weighted_risk")} AS risk_text,
       'Ceiling: 10.00%' AS ceiling_text, {sql.percent("approval", 1)} AS approval_text
FROM (SELECT *, if(deployed > 0, profit, 0) AS shown_profit, approved_loans / evaluated AS approval
      FROM {sql.RUN_TOTALS})"""

SUMMARY = f"""
SELECT run_id, evaluated, approved_loans, deployed, 5e7 AS budget, profit, weighted_risk,
       msme_share, printf('%,d', evaluated) AS evaluated_text,
       printf('%,d', approved_loans) AS approved_text,
       {sql.format_rupees("deployed", 2)} AS deployed_text, {sql.format_rupees("profit", 2)} AS profit_text,
       {sql.percent("weighted_risk")} AS risk_text, {sql.percent("msme_share")} AS msme_text
FROM {sql.RUN_TOTALS}"""

ALLOCATION = f"""
SELECT run_id, unnest(['Deployed', 'Unused Buffer']) AS status,
       unnest([deployed, 5e7 - deployed]) AS amount
FROM {sql.RUN_TOTALS}"""

SCATTER_POINTS = """
SELECT run_id, loan_id, prob_default, expected_interest, approved FROM past_decisions"""

SCATTER_DENSITY = """
SELECT least(floor(prob_default * 100), 99)::INTEGER AS pd_bin,
       floor(expected_interest / 1000)::BIGINT AS interest_bin,
       count(*) FILTER (approved = 1) AS approved_loans,
       count(*) FILTER (approved = 0) AS rejected_loans
FROM past_decisions GROUP BY 1, 2"""

LEDGER = f"""
SELECT run_id, loan_id, purpose, {sql.format_rupees("loan_amnt", 2)} AS amount_text,
       {sql.format_rupees("expected_interest", 2)} AS interest_text,
       {sql.percent("prob_default")} AS pd_text
FROM past_decisions WHERE approved = 1"""

LIMIT_AUDIT = f"""
SELECT *, if(limit_name = 'msme', actual - bound, bound - actual) AS slack,
       slack >= -0.000001 AS satisfied
FROM (SELECT run_id, unnest(['budget', 'risk', 'msme']) AS limit_name,
             unnest([deployed, capital_at_risk, msme_capital]) AS actual,
             unnest([5e7, 0.10 * deployed, 0.015 * deployed]) AS bound
      FROM {sql.RUN_TOTALS})"""

TOP_REJECTED_LOANS = f"""
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY {sql.PROFIT} DESC, loan_id)::INTEGER
           AS place,
       loan_id, loan_amnt, {sql.ADJUSTED_PD} AS adjusted_pd, {sql.PROFIT} AS profit
FROM past_decisions WHERE approved = 0 AND loan_amnt > 0 AND expected_interest IS NOT NULL
QUALIFY place <= 20"""

GUARANTEE_EFFECT = f"""
SELECT run_id, msme_loans, msme_capital, guaranteed_loss, weighted_risk AS risk_with,
       if(deployed > 0, raw_at_risk / deployed, 0) AS risk_without, profit AS profit_with,
       profit_without
FROM (SELECT run_id, {sql.TOTALS}, count(*) FILTER (approved = 1 AND {sql.IS_MSME}) AS msme_loans,
             sum(if({sql.IS_MSME}, 0.8 * prob_default * loan_amnt * approved, 0))
                 AS guaranteed_loss,
             sum(prob_default * loan_amnt * approved) AS raw_at_risk,
             coalesce(sum(expected_interest * (1 - prob_default) * approved), 0) AS profit_without
      FROM past_decisions GROUP BY run_id)"""

PURPOSE_MIX = f"""
SELECT run_id, purpose, evaluated, approved_loans, deployed,
       if(sum(deployed) OVER run > 0, deployed / sum(deployed) OVER run, 0) AS capital_share,
       weighted_risk, profit
FROM (SELECT run_id, purpose, {sql.TOTALS} FROM past_decisions GROUP BY run_id, purpose)
WINDOW run AS (PARTITION BY run_id)"""

BACKTEST = f"""
SELECT run_id, approved, count(*) AS loans, count(is_default) AS matched_loans,
       coalesce(sum(prob_default) FILTER (is_default IS NOT NULL), 0) AS expected_defaults,
       count(*) FILTER (is_default = 1) AS actual_defaults,
       coalesce(sum(loan_amnt * is_default), 0) AS defaulted_capital,
       coalesce(sum({sql.PROFIT}) FILTER (is_default IS NOT NULL), 0) AS expected_profit,
       coalesce(sum(expected_interest * (1 - {sql.RETAINED_RISK_SHARE} * is_default)), 0) AS actual_profit
FROM past_decisions LEFT JOIN (SELECT loan_id, is_default FROM booked_loans) USING (loan_id)
GROUP BY run_id, approved"""

FLIPPED_DECISIONS = """
SELECT loan_id, run_id, lag(run_id) OVER by_run AS previous_run_id, approved, prob_default,
       lag(prob_default) OVER by_run AS previous_prob_default
FROM past_decisions WINDOW by_run AS (PARTITION BY loan_id ORDER BY run_id)
QUALIFY approved <> lag(approved) OVER by_run"""

STRESSED_RUNS = f"""
SELECT run_id, stress_pct, capital_at_risk, weighted_risk, profit,
       weighted_risk - 0.10 > 1e-12 AS over_ceiling
FROM (SELECT run_id, stress_pct, {sql.TOTALS}
      FROM (SELECT * REPLACE (least(1, prob_default * stress_pct / 100) AS prob_default)
            FROM (SELECT *, unnest([100, 125, 150, 200, 300]) AS stress_pct FROM past_decisions))
      GROUP BY run_id, stress_pct)"""
