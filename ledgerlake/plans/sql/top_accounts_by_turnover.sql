-- Ten accounts of largest rouble turnover per month of 2024, ties to the smaller id.
WITH t AS (
    {account_turnover}
), m AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk,
           CAST(SUM(debet_amount_rub + credit_amount_rub) AS DECIMAL(23,8)) AS turnover_rub
    FROM t WHERE on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY turnover_rub DESC, account_rk ASC) AS rnk FROM m
)
SELECT month, CAST(rnk AS INTEGER) AS rank, account_rk, turnover_rub FROM r WHERE rnk <= 10
