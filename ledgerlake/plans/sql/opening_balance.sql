-- Opening snapshot (2023-12-31, either text format, repeats removed) at the
-- highest rate of the row's own currency valid that day, 1 when none.
WITH raw AS (
    SELECT COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE AS on_date,
           on_date AS on_text, account_rk, currency_rk, balance_out
    FROM ft_balance_f
), snap_all AS (
    SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM raw
), snap AS (
    SELECT * FROM snap_all
), r AS (
    SELECT currency_rk, MAX(CAST(CAST(reduced_cource AS VARCHAR) AS DECIMAL(14,8))) AS rate
    FROM md_exchange_rate_d
    WHERE reduced_cource IS NOT NULL AND DATE '2023-12-31' BETWEEN data_actual_date AND data_actual_end_date
    GROUP BY currency_rk
)
SELECT s.on_date, s.account_rk,
       CAST(CAST(s.balance_out AS VARCHAR) AS DECIMAL(23,8)) AS balance_out,
       CAST(CAST(CAST(s.balance_out AS VARCHAR) AS DECIMAL(23,8)) * CAST(COALESCE(r.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS balance_out_rub
FROM snap s LEFT JOIN r ON r.currency_rk = s.currency_rk
WHERE s.on_date = DATE '2023-12-31'
