-- The 2024-06-30 snapshot against the computed balances of that day.
WITH b AS (
    {daily_balance}
), snap AS (
    SELECT DISTINCT
           COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE AS d,
           account_rk, currency_rk, balance_out
    FROM ft_balance_f
), j AS (
    SELECT s.account_rk, CAST(CAST(s.balance_out AS VARCHAR) AS DECIMAL(23,8)) AS sb, b.balance_out AS cb
    FROM snap s LEFT JOIN b ON b.account_rk = s.account_rk AND b.on_date = DATE '2024-06-30'
    WHERE s.d = DATE '2024-06-30'
)
SELECT account_rk, sb AS snapshot_balance, cb AS computed_balance,
       CAST(COALESCE(cb, 0) - COALESCE(sb, 0) AS DECIMAL(23,8)) AS difference,
       COALESCE(cb = sb, false) AS matches
FROM j
