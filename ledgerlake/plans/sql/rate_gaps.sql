-- Runs of consecutive 2024 days on which a currency of the rate extract has no valid rate.
WITH cur AS (
    SELECT DISTINCT currency_rk FROM md_exchange_rate_d
), days AS (
    SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), missing AS (
    SELECT c.currency_rk, d.on_date
    FROM cur c CROSS JOIN days d
    WHERE NOT EXISTS (
        SELECT 1 FROM md_exchange_rate_d x
        WHERE x.currency_rk = c.currency_rk AND x.reduced_cource IS NOT NULL
          AND d.on_date BETWEEN x.data_actual_date AND x.data_actual_end_date
    )
), runs AS (
    SELECT currency_rk, on_date,
           on_date - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY on_date) AS INTEGER) AS grp
    FROM missing
)
SELECT currency_rk, MIN(on_date) AS gap_start, MAX(on_date) AS gap_end, COUNT(*) AS days
FROM runs GROUP BY currency_rk, grp
