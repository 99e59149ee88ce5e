-- Rouble turnover of 2024 per day and ledger account, each account placed by
-- its version with the latest start on or before the day.
WITH t AS (
    {account_turnover}
), placed AS (
    SELECT t.on_date, t.account_rk, any_value(t.debet_amount_rub) AS debet_amount_rub,
           any_value(t.credit_amount_rub) AS credit_amount_rub,
           arg_max(a.account_number, a.data_actual_date) AS account_number
    FROM t JOIN md_account_d a ON a.account_rk = t.account_rk AND a.data_actual_date <= t.on_date
    WHERE t.on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY t.on_date, t.account_rk
)
SELECT on_date, SUBSTRING(account_number, 1, 5) AS ledger_account,
       CAST(SUM(debet_amount_rub) AS DECIMAL(23,8)) AS debet_rub,
       CAST(SUM(credit_amount_rub) AS DECIMAL(23,8)) AS credit_rub,
       COUNT(DISTINCT account_rk) AS accounts
FROM placed GROUP BY 1, 2
