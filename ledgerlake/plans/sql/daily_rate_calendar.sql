-- Rate of every currency of the extract on every day of 2024, else 1.
WITH cur AS (
    SELECT DISTINCT currency_rk FROM md_exchange_rate_d
), days AS (
    SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), r AS (
    SELECT c.currency_rk, d.on_date, MAX(CAST(CAST(x.reduced_cource AS VARCHAR) AS DECIMAL(14,8))) AS rate
    FROM cur c CROSS JOIN days d
    LEFT JOIN md_exchange_rate_d x ON x.currency_rk = c.currency_rk AND x.reduced_cource IS NOT NULL
     AND d.on_date BETWEEN x.data_actual_date AND x.data_actual_end_date
    GROUP BY 1, 2
)
SELECT currency_rk, on_date, CAST(COALESCE(rate, 1) AS DECIMAL(14,8)) AS rate, rate IS NOT NULL AS has_rate FROM r
