-- Month-end balances of 2024 per currency of the version valid that day.
WITH b AS (
    {daily_balance}
), placed AS (
    SELECT b.on_date, b.account_rk, any_value(b.balance_out) AS bo, any_value(b.balance_out_rub) AS br,
           arg_max(a.currency_rk, a.data_actual_date) AS currency_rk
    FROM b JOIN md_account_d a
      ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE b.on_date = last_day(b.on_date) AND year(b.on_date) = 2024
    GROUP BY b.on_date, b.account_rk
)
SELECT on_date, currency_rk,
       CAST(SUM(COALESCE(bo, 0)) AS DECIMAL(23,8)) AS balance,
       CAST(SUM(COALESCE(br, 0)) AS DECIMAL(23,8)) AS balance_rub,
       COUNT(*) AS accounts
FROM placed GROUP BY 1, 2
