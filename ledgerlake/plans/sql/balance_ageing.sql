-- Year-end balances split by the month of the inflows that are left, oldest spent first.
WITH b AS (
    {daily_balance}
), flows AS (
    SELECT account_rk, on_date, COALESCE(balance_out, 0) AS balance,
           GREATEST(COALESCE(balance_out, 0) - LAG(COALESCE(balance_out, 0), 1, 0) OVER (PARTITION BY account_rk ORDER BY on_date), 0) AS inflow
    FROM b
), due AS (
    SELECT account_rk, balance AS due FROM flows WHERE on_date = DATE '2024-12-31' AND balance > 0
), spent AS (
    SELECT f.account_rk, f.on_date, f.inflow, d.due,
           SUM(f.inflow) OVER (PARTITION BY f.account_rk ORDER BY f.on_date DESC) - f.inflow AS later
    FROM flows f JOIN due d ON d.account_rk = f.account_rk
)
SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month,
       CAST(SUM(LEAST(inflow, due - later)) AS DECIMAL(23,8)) AS amount
FROM spent WHERE inflow > 0 AND later < due
GROUP BY ALL
