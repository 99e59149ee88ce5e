-- Turnover of 2024 per month and currency of the version started by the day.
WITH t AS (
    {account_turnover}
), placed AS (
    SELECT t.on_date, t.account_rk, any_value(t.debet_amount) AS d, any_value(t.debet_amount_rub) AS dr,
           any_value(t.credit_amount) AS c, any_value(t.credit_amount_rub) AS cr,
           arg_max(a.currency_rk, a.data_actual_date) AS currency_rk
    FROM t LEFT JOIN md_account_d a ON a.account_rk = t.account_rk AND a.data_actual_date <= t.on_date
    WHERE t.on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY t.on_date, t.account_rk
)
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, currency_rk,
       CAST(SUM(d) AS DECIMAL(23,8)) AS debet, CAST(SUM(dr) AS DECIMAL(23,8)) AS debet_rub,
       CAST(SUM(c) AS DECIMAL(23,8)) AS credit, CAST(SUM(cr) AS DECIMAL(23,8)) AS credit_rub
FROM placed GROUP BY 1, 2
