"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The tests compare each job with its reference query, so nothing here is shared with the Spark code.
"""

NUMERIC_FEATURES = (
    "int_rate installment annual_inc dti delinq_2yrs pub_rec revol_util term_months loan_amnt "
    "expected_interest grade_num home_ownership_num verification_num"
).split()

TEXT_COLUMNS = (
    "id member_id loan_amnt term int_rate installment grade emp_title emp_length home_ownership "
    "annual_inc verification_status issue_d loan_status loan_desc purpose addr_state dti "
    "delinq_2yrs pub_rec revol_util"
).split()


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or yields null if it is invalid."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    is_numeric = f"regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    return f"(CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END)"


def format_rupees(amount: str, decimals: int) -> str:
    """Return SQL that formats an amount as rupees with Indian digit grouping.

    The amount is rounded to ``decimals`` places, or truncated if ``decimals`` is 0.
    """
    display_amount = amount if decimals else f"trunc({amount})"
    digits = f"printf('%.{decimals}f', abs({display_amount}))"
    suffix_length = 4 + decimals if decimals else 3
    grouped_prefix = f"reverse(regexp_replace(reverse(left({digits}, -{suffix_length})), '(..?)', ',\\1', 'g'))"
    sign = f"CASE WHEN {amount} < 0 AND {digits}::DOUBLE > 0 THEN '-' ELSE '' END"
    return f"('₹' || {sign} || {grouped_prefix} || right({digits}, {suffix_length}))"


def percent(fraction: str, decimals: int = 2) -> str:
    """Return SQL that formats a fraction as a percentage."""
    return f"printf('%.{decimals}f%%', ({fraction}) * 100)"


def unpivot_features(table: str) -> str:
    """Return SQL that unpivots numeric features to ``feature``, ``value`` and ``is_default``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {name}::DOUBLE AS value, is_default FROM {table}"
        for name in NUMERIC_FEATURES
    )


def auc_by_group(scored_table: str, group_expr: str) -> str:
    """Return SQL for the class counts and rank-sum AUC of ``prob_default`` by ``group_expr``."""
    return f"""
    SELECT segment, count(*) FILTER (is_default = 1) AS defaults,
           count(*) FILTER (is_default = 0) AS non_defaults,
           (sum(mid_rank * is_default) - defaults * (defaults + 1) / 2)
               / nullif(defaults * non_defaults, 0) AS auc
    FROM (SELECT {group_expr} AS segment, is_default,
                 rank() OVER (PARTITION BY {group_expr} ORDER BY prob_default)
                     + (count(*) OVER (PARTITION BY {group_expr}, prob_default) - 1) / 2 AS mid_rank
          FROM {scored_table})
    GROUP BY segment"""


PARSED_COLUMNS = {
    "loan_amnt": number("loan_amnt"),
    "term": number("regexp_extract(term, '[0-9]+')"),
    "int_rate": number("replace(int_rate, '%', '')"),
    "installment": number("installment"),
    "annual_inc": number("annual_inc"),
    "dti": number("dti"),
    "delinq_2yrs": number("delinq_2yrs"),
    "pub_rec": number("pub_rec"),
    "revol_util": number("replace(revol_util, '%', '')"),
}

IS_DEFAULT = """(CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)',
    'Does not meet the credit policy. Status:Charged Off') THEN 1 ELSE 0 END)"""
GRADE_NUM = "list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], grade)::INTEGER"
HOME_OWNERSHIP_NUM = "(CASE home_ownership WHEN 'MORTGAGE' THEN 3 WHEN 'OWN' THEN 2 WHEN 'RENT' THEN 1 ELSE 0 END)"
VERIFICATION_NUM = "(CASE verification_status WHEN 'Verified' THEN 2 WHEN 'Source Verified' THEN 1 ELSE 0 END)"

FEATURE_COLUMNS = f"""
    id AS loan_id, {PARSED_COLUMNS["int_rate"]} AS int_rate, {PARSED_COLUMNS["installment"]} AS installment,
    {PARSED_COLUMNS["annual_inc"]} AS annual_inc, {PARSED_COLUMNS["dti"]} AS dti,
    {PARSED_COLUMNS["delinq_2yrs"]} AS delinq_2yrs, {PARSED_COLUMNS["pub_rec"]} AS pub_rec,
    {PARSED_COLUMNS["revol_util"]} AS revol_util, {PARSED_COLUMNS["term"]} AS term_months,
    {PARSED_COLUMNS["loan_amnt"]} AS loan_amnt, {IS_DEFAULT} AS is_default,
    {PARSED_COLUMNS["installment"]} * {PARSED_COLUMNS["term"]} - {PARSED_COLUMNS["loan_amnt"]} AS expected_interest,
    {GRADE_NUM} AS grade_num, {HOME_OWNERSHIP_NUM} AS home_ownership_num,
    {VERIFICATION_NUM} AS verification_num, purpose"""

DEDUPLICATED_RECORDS = """(SELECT * FROM raw_loan_data WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1)"""

LATEST_FEATURES = f"""(SELECT {FEATURE_COLUMNS}, update_id FROM loan_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""

IS_MSME = "(purpose IS NOT DISTINCT FROM 'small_business')"
RETAINED_RISK_SHARE = f"(CASE WHEN {IS_MSME} THEN 0.2::DOUBLE ELSE 1 END)"
ADJUSTED_PD = f"(prob_default * {RETAINED_RISK_SHARE})"
PROFIT = f"(expected_interest * (1 - {ADJUSTED_PD}))"

SCORED_LOANS = """(SELECT * FROM booked_loans JOIN loan_scores USING (loan_id)
    WHERE prob_default IS NOT NULL)"""

CANDIDATES = f"""(SELECT loan_id, loan_amnt, purpose, expected_interest, prob_default
    FROM {SCORED_LOANS} WHERE loan_amnt IS NOT NULL)"""

# Contribution of one saved_models row to the logit of the feature row it is joined with.
CONTRIBUTION = f"""(CASE WHEN feature = 'intercept' THEN weight ELSE weight * ((CASE
    {" ".join(f"WHEN feature = '{n}' THEN coalesce({n}, fill_value)" for n in NUMERIC_FEATURES)}
    WHEN starts_with(feature, 'purpose_')
        THEN (feature IS NOT DISTINCT FROM 'purpose_' || purpose)::DOUBLE
    END - center) / (CASE WHEN spread = 0 THEN 1 ELSE spread END)) END)"""
PROBABILITY = f"(1 / (1 + exp(-coalesce(sum({CONTRIBUTION} ORDER BY feature), 0))))"
LATEST_MODEL = "(SELECT * FROM saved_models QUALIFY model_id = max(model_id) OVER ())"

TOTALS = f"""
    count(*) AS evaluated, count(*) FILTER (approved = 1) AS approved_loans,
    coalesce(sum(loan_amnt) FILTER (approved = 1), 0) AS deployed,
    coalesce(sum({PROFIT}) FILTER (approved = 1), 0) AS profit,
    coalesce(sum({ADJUSTED_PD} * loan_amnt) FILTER (approved = 1), 0) AS capital_at_risk,
    coalesce(sum(loan_amnt) FILTER (approved = 1 AND {IS_MSME}), 0) AS msme_capital,
    CASE WHEN deployed > 0 THEN capital_at_risk / deployed ELSE 0 END AS weighted_risk,
    CASE WHEN deployed > 0 THEN msme_capital / deployed ELSE 0 END AS msme_share"""
RUN_TOTALS = f"(SELECT run_id, {TOTALS} FROM past_decisions GROUP BY run_id)"
