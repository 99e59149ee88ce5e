-- Every account version with its ledger account from the latest chart version.
WITH chart AS (
    SELECT CAST(ledger_account AS VARCHAR) AS ledger_account, arg_max(chapter, start_date) AS chapter,
           arg_max(ledger_account_name, start_date) AS ledger_account_name
    FROM md_ledger_account_s GROUP BY ledger_account
)
SELECT a.account_rk, a.data_actual_date, SUBSTRING(a.account_number, 1, 5) AS ledger_account, c.chapter, c.ledger_account_name
FROM md_account_d a LEFT JOIN chart c ON c.ledger_account = SUBSTRING(a.account_number, 1, 5)
