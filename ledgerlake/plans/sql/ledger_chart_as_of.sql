-- The chart version valid on 2024-12-31 per ledger account, latest start first.
SELECT ledger_account, arg_max(start_date, start_date) AS start_date, arg_max(chapter, start_date) AS chapter,
       arg_max(ledger1_account, start_date) AS ledger1_account,
       arg_max(ledger_account_name, start_date) AS ledger_account_name,
       arg_max(characteristic, start_date) AS characteristic
FROM md_ledger_account_s
WHERE start_date <= DATE '2024-12-31' AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
GROUP BY ledger_account
