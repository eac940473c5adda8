"""DuckDB reference queries for the jobs in ``loading``."""

from creditloom.plans import shared_sql as sql

_NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

_SPLIT_RECORDS = f"""(
    SELECT file_name, record_text,
           [CASE WHEN v NOT IN {_NULL_MARKERS} THEN v END FOR v IN
               [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN
                   regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]] AS fields
    FROM loan_csv_records WHERE record_no > 0 AND record_text <> '')"""

LOADED_RECORDS_BY_FILE = f"""
SELECT file_name,
       {", ".join(f"fields[{pos}] AS {name}" for pos, name in enumerate(sql.TEXT_COLUMNS, start=1))}
FROM {_SPLIT_RECORDS} WHERE len(fields) <= 21"""

LOADED_RECORDS = f"SELECT * EXCLUDE (file_name) FROM ({LOADED_RECORDS_BY_FILE})"

REJECTED_RECORDS = f"""
SELECT file_name, fields[1] AS id, record_text AS overlong_record
FROM {_SPLIT_RECORDS} WHERE len(fields) > 21"""

LOAN_FEATURES = f"SELECT {sql.FEATURE_COLUMNS} FROM {sql.DEDUPLICATED_RECORDS}"

MERGED_FEATURES = f"""
WITH latest AS {sql.LATEST_FEATURES}
SELECT * EXCLUDE (update_id),
       CASE WHEN loan_id IN (SELECT loan_id FROM booked_loans) THEN 'updated' ELSE 'inserted' END
           AS merge_action
FROM latest
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM booked_loans ANTI JOIN latest USING (loan_id)"""

MERGED_SCORES = f"""
WITH rescored AS (
    SELECT loan_id, {sql.PROBABILITY} AS prob_default, model_id
    FROM {sql.LATEST_FEATURES}, {sql.LATEST_MODEL} GROUP BY loan_id, model_id)
SELECT * FROM rescored
UNION ALL
SELECT loan_id, prob_default, NULL FROM loan_scores ANTI JOIN rescored USING (loan_id)"""

EXPORTED_DECISIONS = "SELECT * FROM past_decisions"
