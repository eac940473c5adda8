"""DuckDB reference queries for the jobs in ``scoring``."""

from creditloom.plans import shared_sql as sql

SAVED_MODEL_SCORES = f"""
SELECT model_id, loan_id, {sql.PROBABILITY} AS prob_default
FROM booked_loans, saved_models GROUP BY model_id, loan_id"""

SAVED_MODEL_QUALITY = f"""
WITH scored AS MATERIALIZED (
    SELECT model_id, prob_default, is_default
    FROM ({SAVED_MODEL_SCORES}) JOIN booked_loans USING (loan_id))
SELECT model_id, count(is_default) AS loans, avg(prob_default) AS mean_score,
       avg(is_default) AS default_rate, avg(pow(prob_default - is_default, 2)) AS brier,
       avg(-ln(greatest(if(is_default = 1, prob_default, 1 - prob_default), 1e-9)))
           FILTER (is_default IS NOT NULL) AS log_loss,
       any_value(auc) AS auc
FROM (SELECT DISTINCT model_id FROM saved_models) LEFT JOIN scored USING (model_id)
LEFT JOIN ({sql.auc_by_group("scored", "model_id")}) ON segment = model_id
GROUP BY model_id"""

TOP_REASONS = f"""
SELECT loan_id,
       row_number() OVER (PARTITION BY loan_id ORDER BY contribution DESC, feature)::INTEGER
           AS place,
       feature, contribution
FROM (SELECT loan_id, feature, {sql.CONTRIBUTION} AS contribution
      FROM booked_loans, {sql.LATEST_MODEL})
WHERE feature <> 'intercept' AND contribution > 0 QUALIFY place <= 3"""

STORED_SCORE_AUC = f"""
SELECT coalesce(max(defaults), 0) AS defaults, coalesce(max(non_defaults), 0) AS non_defaults,
       max(auc) AS auc
FROM ({sql.auc_by_group(sql.SCORED_LOANS, "true")})"""

ROC_POINTS = f"""
SELECT DISTINCT prob_default AS threshold,
       (sum(is_default) OVER at_least)::BIGINT AS true_positives,
       (sum(1 - is_default) OVER at_least)::BIGINT AS false_positives,
       true_positives / nullif(sum(is_default) OVER (), 0) AS tpr,
       false_positives / nullif(sum(1 - is_default) OVER (), 0) AS fpr
FROM {sql.SCORED_LOANS} WINDOW at_least AS (ORDER BY prob_default DESC)"""

SCORE_DECILES = f"""
SELECT decile::INTEGER AS decile, count(*) AS loans, sum(is_default)::BIGINT AS defaults,
       min(prob_default) AS min_score, max(prob_default) AS max_score,
       avg(prob_default) AS mean_score, avg(is_default) AS default_rate,
       avg(is_default) / nullif(any_value(overall), 0) AS lift
FROM (SELECT *, avg(is_default) OVER () AS overall,
             10 * (row_number() OVER (ORDER BY prob_default, loan_id) - 1) // count(*) OVER () + 1
                 AS decile
      FROM {sql.SCORED_LOANS})
GROUP BY decile"""

CUTOFF_OUTCOMES = f"""
SELECT cutoff_pct::INTEGER AS cutoff_pct,
       count(*) FILTER (rejected AND is_default = 1) AS rejected_defaults,
       count(*) FILTER (rejected AND is_default = 0) AS rejected_good,
       count(*) FILTER (NOT rejected AND is_default = 1) AS accepted_defaults,
       count(*) FILTER (NOT rejected AND is_default = 0) AS accepted_good,
       avg(is_default) FILTER (rejected) AS reject_precision,
       avg(rejected::INTEGER) FILTER (is_default = 1) AS reject_recall,
       avg(is_default) FILTER (NOT rejected) AS accepted_default_rate,
       coalesce(sum(loan_amnt) FILTER (NOT rejected), 0) AS accepted_capital
FROM (SELECT *, prob_default >= cutoff_pct / 100 AS rejected
      FROM range(1, 100) AS cutoffs(cutoff_pct) LEFT JOIN {sql.SCORED_LOANS} ON true)
GROUP BY cutoff_pct"""
