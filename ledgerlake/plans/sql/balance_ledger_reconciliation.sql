-- Month-end balances per ledger account against the closing totals of the monthly reports.
WITH b AS (
    {daily_balance}
), r AS (
    {trial_balance_all_months}
), placed AS (
    SELECT b.on_date, b.account_rk, any_value(b.balance_out_rub) AS balance,
           SUBSTRING(arg_max(a.account_number, a.data_actual_date), 1, 5) AS ledger_account
    FROM b JOIN md_account_d a
      ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE b.on_date = last_day(b.on_date) AND year(b.on_date) = 2024
    GROUP BY b.on_date, b.account_rk
), mart AS (
    SELECT on_date, ledger_account, COUNT(*) AS accounts, SUM(balance) AS total FROM placed GROUP BY 1, 2
)
SELECT COALESCE(m.on_date, r.to_date) AS on_date,
       COALESCE(m.ledger_account, r.ledger_account) AS ledger_account,
       COALESCE(m.accounts, 0) AS accounts,
       CAST(COALESCE(m.total, 0) AS DECIMAL(23,8)) AS mart_total,
       r.balance_out_total AS report_total,
       CAST(COALESCE(m.total, 0) - COALESCE(r.balance_out_total, 0) AS DECIMAL(23,8)) AS difference,
       COALESCE(r.balance_out_total = COALESCE(m.total, 0), FALSE) AS matches
FROM mart m FULL JOIN r ON r.to_date = m.on_date AND r.ledger_account = m.ledger_account
