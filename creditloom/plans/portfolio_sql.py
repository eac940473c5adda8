"""DuckDB reference queries for the jobs in ``portfolio`` that do not run the optimiser."""

from creditloom.plans import shared_sql as sql

PRICED_CANDIDATES = f"""
SELECT *, {sql.IS_MSME} AS is_msme, {sql.ADJUSTED_PD} AS adjusted_pd, {sql.PROFIT} AS profit
FROM {sql.CANDIDATES}"""

APPLICANT_BATCH = f"""
SELECT *, md5(loan_id) AS digest,
       row_number() OVER (ORDER BY md5(loan_id), loan_id)::INTEGER AS sample_no
FROM {sql.CANDIDATES} QUALIFY sample_no <= 15000"""

LABELLED_CANDIDATES = f"""
SELECT *, (loan_id IN (SELECT loan_id FROM past_decisions WHERE approved = 1))::INTEGER AS approved
FROM {sql.CANDIDATES}"""

MSME_FEASIBILITY = f"""
SELECT *, msme_capital < required_capital AS shortfall,
       least(0.015, msme_capital / 5e7) AS suggested_floor,
       {sql.format_rupees("msme_capital", 0)} AS available_text,
       {sql.format_rupees("required_capital", 0)} AS required_text
FROM (SELECT count(*) AS candidates, coalesce(sum(loan_amnt), 0) AS total_capital,
             coalesce(sum(loan_amnt) FILTER ({sql.IS_MSME}), 0) AS msme_capital,
             750000::DOUBLE AS required_capital
      FROM {sql.CANDIDATES})"""

GREEDY_YIELD_SELECTION = f"""
SELECT row_number() OVER so_far AS place, loan_id, sum(loan_amnt) OVER so_far AS running_capital,
       sum(profit) OVER so_far AS running_profit,
       sum(adjusted_pd * loan_amnt) OVER so_far / running_capital AS running_risk,
       sum(if(is_msme, loan_amnt, 0)) OVER so_far / running_capital AS running_msme_share
FROM ({PRICED_CANDIDATES}) WHERE loan_amnt > 0 AND profit > 0
WINDOW so_far AS (ORDER BY profit / loan_amnt DESC, loan_id)
QUALIFY running_capital <= 5e7"""
