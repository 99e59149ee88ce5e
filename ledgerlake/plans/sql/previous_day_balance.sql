-- Each 2024 rouble balance beside the previous calendar day's.
WITH b AS (
    {daily_balance}
)
SELECT x.on_date, x.account_rk, x.balance_out_rub, p.balance_out_rub AS prev_balance_out_rub,
       CAST(x.balance_out_rub - COALESCE(p.balance_out_rub, 0) AS DECIMAL(23,8)) AS change_rub
FROM b x LEFT JOIN b p ON p.account_rk = x.account_rk AND p.on_date = x.on_date - 1
WHERE x.on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
