-- Days of 2024 with a negative balance per account.
WITH b AS (
    {daily_balance}
)
SELECT account_rk, COUNT(*) FILTER (WHERE balance_out < 0) AS negative_days,
       MIN(on_date) FILTER (WHERE balance_out < 0) AS first_negative,
       MIN(balance_out) AS min_balance
FROM b WHERE on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY account_rk HAVING COUNT(*) FILTER (WHERE balance_out < 0) > 0
