"""DuckDB reference queries for the jobs in ``book_statistics``."""

from itertools import combinations

from creditloom.plans import shared_sql as sql

CLASS_BALANCE = (
    "SELECT is_default, count(*) AS loans FROM booked_loans GROUP BY ALL ORDER BY 1"
)

PURPOSE_COUNTS = (
    "SELECT purpose, count(*) AS loans FROM booked_loans GROUP BY ALL ORDER BY 2 DESC"
)

_DEFAULT_RATES = """
    count(*) AS loans, count(*) FILTER (is_default = 1) AS defaults,
    avg(is_default) AS default_rate, coalesce(sum(loan_amnt), 0) AS capital"""

DEFAULT_CUBE = f"""
SELECT grouping(grade_num, term_months, purpose)::INTEGER AS totalled,
       grade_num, term_months, purpose, {_DEFAULT_RATES}
FROM booked_loans GROUP BY CUBE (grade_num, term_months, purpose) HAVING count(*) > 0"""

VINTAGE_RATES = f"""
SELECT CASE WHEN regexp_full_match(issue_d, '[A-Z][a-z][a-z]-(19|20)[0-9][0-9]')
            THEN try_strptime(issue_d, '%b-%Y')::DATE END AS issue_month,
       grade_num, {_DEFAULT_RATES}, avg(int_rate) AS mean_int_rate
FROM (SELECT {sql.FEATURE_COLUMNS}, issue_d FROM {sql.DEDUPLICATED_RECORDS}) GROUP BY 1, 2"""

CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS loans,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM booked_loans WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted([*sql.NUMERIC_FEATURES, "is_default"]), 2)
)

_BOOK_AND_BIN_EDGES_CTES = f"""
book AS ({sql.unpivot_features("booked_loans")}),
edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted
          FROM book WHERE value IS NOT NULL GROUP BY feature))"""

_BIN_NO = """(CASE WHEN value IS NULL THEN -1
    ELSE coalesce(len([e FOR e IN edges IF e < value]), 0) END)::INTEGER"""

INFORMATION_VALUE = f"""
WITH {_BOOK_AND_BIN_EDGES_CTES},
bins AS (
    SELECT feature, {_BIN_NO} AS bin_no, count(*) FILTER (is_default = 0) AS good_loans,
           count(*) FILTER (is_default = 1) AS defaults
    FROM book LEFT JOIN edges USING (feature) GROUP BY 1, 2),
shares AS (
    SELECT *, (good_loans + 0.5) / sum(good_loans + 0.5) OVER (PARTITION BY feature) AS g,
           (defaults + 0.5) / sum(defaults + 0.5) OVER (PARTITION BY feature) AS d
    FROM bins)
SELECT feature, bin_no, good_loans, defaults, ln(g / d) AS woe,
       sum((g - d) * ln(g / d)) OVER (PARTITION BY feature) AS information_value
FROM shares"""

DRIFT = f"""
WITH {_BOOK_AND_BIN_EDGES_CTES},
loaded AS MATERIALIZED (SELECT {sql.FEATURE_COLUMNS} FROM {sql.DEDUPLICATED_RECORDS}),
sides AS (
    SELECT *, false AS is_new FROM book
    UNION ALL SELECT *, true FROM ({sql.unpivot_features("loaded")})),
bins AS (
    SELECT feature, {_BIN_NO} AS bin_no,
           count(*) FILTER (NOT is_new) / (SELECT nullif(count(*), 0) FROM booked_loans) AS old,
           count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM loaded) AS new
    FROM sides LEFT JOIN edges USING (feature) GROUP BY 1, 2),
indices AS (
    SELECT feature, sum((b - a) * ln(b / a)) AS psi
    FROM (SELECT feature, greatest(old, 0.0001) AS a, greatest(new, 0.0001) AS b
          FROM bins WHERE old + new IS NOT NULL)
    GROUP BY feature),
means AS (
    SELECT feature, avg(value) FILTER (NOT is_new) AS old_mean,
           avg(value) FILTER (is_new) AS new_mean
    FROM sides GROUP BY feature)
SELECT * FROM (SELECT unnest({sql.NUMERIC_FEATURES}) AS feature)
LEFT JOIN indices USING (feature) LEFT JOIN means USING (feature)"""

_DATED_UPDATES = """(SELECT DISTINCT id, changed_at, update_id, loan_status FROM loan_updates
    WHERE id IS NOT NULL AND changed_at IS NOT NULL)"""
_UPDATE_WINDOW = "(PARTITION BY id ORDER BY changed_at, update_id)"

STATUS_HISTORY = f"""
WITH islands AS (
    SELECT *, row_number() OVER {_UPDATE_WINDOW}
              - row_number() OVER (PARTITION BY id, loan_status ORDER BY changed_at, update_id)
              AS island,
           row_number() OVER {_UPDATE_WINDOW} AS place
    FROM {_DATED_UPDATES}),
spells AS (
    SELECT id, loan_status, min(place) AS place, min(changed_at) AS valid_from, count(*) AS updates
    FROM islands GROUP BY id, loan_status, island)
SELECT id AS loan_id, (row_number() OVER in_loan)::INTEGER AS spell_no, loan_status,
       {sql.IS_DEFAULT} AS is_default, valid_from, lead(valid_from) OVER in_loan AS valid_to,
       updates
FROM spells WINDOW in_loan AS (PARTITION BY id ORDER BY place)"""

ROLL_RATES = f"""
SELECT from_status, to_status, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS roll_rate
FROM (SELECT lag(loan_status) OVER {_UPDATE_WINDOW} AS from_status, loan_status AS to_status
      FROM {_DATED_UPDATES} WHERE loan_status IS NOT NULL)
WHERE from_status IS NOT NULL GROUP BY from_status, to_status"""
