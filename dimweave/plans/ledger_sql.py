"""Reference SQL (DuckDB dialect) for the ledger, branch and control-table jobs, used by the tests."""

from dimweave.plans.customer_sql import date_text


def slash_timestamp(col: str) -> str:
    """dd/MM/yyyy HH:mm:ss text, read in UTC; anything else is NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime({col}, '%d/%m/%Y %H:%M:%S')) END")


CONVERTED_POSTINGS = f"""
SELECT CAST(posting_id AS BIGINT) AS posting_id, CAST(acct_id AS BIGINT) AS acct_id,
       CAST(amount AS DECIMAL(14,2)) AS amount, currency,
       {slash_timestamp('posted_at')} AS posted_at, {date_text('value_date')} AS value_date,
       memo, batch_file
FROM ledger_extract
"""

POSTING_NUMBERS = """
SELECT posting_id, acct_id, CAST(posting_id AS BIGINT) AS posting_id_num, CAST(acct_id AS BIGINT) AS acct_id_num
FROM ledger_extract
"""

POSTING_AMOUNTS = "SELECT posting_id, amount AS amount_text, CAST(amount AS DOUBLE) AS amount FROM ledger_extract"

POSTING_DATES = f"""
SELECT posting_id, {slash_timestamp('posted_at')} AS posted_at, {date_text('value_date')} AS value_date FROM ledger_extract
"""

CONVERTED_BRANCHES = f"""
SELECT branch_code, branch_name, region, {date_text('opened')} AS opened, manager, status FROM branch_ref
"""

DATE_CONVERSION_LOSSES = f"""
SELECT 'stage.branch_ref' AS source, 'opened' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(opened) AS BIGINT) AS text_rows,
       CAST(count(*) FILTER (WHERE opened IS NOT NULL AND ({date_text('opened')}) IS NULL) AS BIGINT) AS lost
FROM branch_ref
UNION ALL
SELECT 'stage.cust_extract', 'signup_date', count(*), count(signup_date),
       count(*) FILTER (WHERE signup_date IS NOT NULL AND ({date_text('signup_date')}) IS NULL)
FROM cust_extract
UNION ALL
SELECT 'stage.cust_extract', 'last_seen', count(*), count(last_seen),
       count(*) FILTER (WHERE last_seen IS NOT NULL AND NOT regexp_full_match(last_seen,
             '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             OR (last_seen IS NOT NULL AND try_strptime(last_seen, '%Y-%m-%d %H:%M:%S') IS NULL))
FROM cust_extract
UNION ALL
SELECT 'stage.ledger_extract', 'posted_at', count(*), count(posted_at),
       count(*) FILTER (WHERE posted_at IS NOT NULL AND ({slash_timestamp('posted_at')}) IS NULL)
FROM ledger_extract
UNION ALL
SELECT 'stage.ledger_extract', 'value_date', count(*), count(value_date),
       count(*) FILTER (WHERE value_date IS NOT NULL AND ({date_text('value_date')}) IS NULL)
FROM ledger_extract
"""
