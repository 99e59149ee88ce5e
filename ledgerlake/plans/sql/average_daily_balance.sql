-- Average rouble balance per account and month, rounded half away from zero
-- to 8 places in exact integer arithmetic on units of 1e-8.
WITH b AS (
    {daily_balance}
), m AS (
    SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month, COUNT(*) AS n,
           CAST(SUM(COALESCE(balance_out_rub, 0)) * 100000000 AS HUGEINT) AS u
    FROM b WHERE on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
)
SELECT account_rk, month, CAST(n AS INTEGER) AS days,
       CAST(CAST(CASE WHEN u >= 0 THEN (2 * u + n) // (2 * n) ELSE -((2 * (-u) + n) // (2 * n)) END AS DECIMAL(30,0))
            * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(23,8)) AS avg_balance_rub
FROM m
