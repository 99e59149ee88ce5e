-- Opening snapshot converted at the highest rate ever recorded for any of the
-- account's snapshot currencies.
WITH raw AS (
    SELECT COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE AS on_date,
           on_date AS on_text, account_rk, currency_rk, balance_out
    FROM ft_balance_f
), snap_all AS (
    SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM raw
), snap AS (
    SELECT * FROM snap_all
), acct_rate AS (
    SELECT b.account_rk, MAX(CAST(CAST(r.reduced_cource AS VARCHAR) AS DECIMAL(14,8))) AS rate
    FROM (SELECT DISTINCT account_rk, currency_rk FROM ft_balance_f WHERE currency_rk IS NOT NULL) b
    JOIN md_exchange_rate_d r ON r.currency_rk = b.currency_rk AND r.reduced_cource IS NOT NULL
    GROUP BY b.account_rk
)
SELECT s.on_date, s.account_rk,
       CAST(CAST(s.balance_out AS VARCHAR) AS DECIMAL(23,8)) AS balance_out,
       CAST(CAST(CAST(s.balance_out AS VARCHAR) AS DECIMAL(23,8)) * CAST(COALESCE(a.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS balance_out_rub
FROM snap s LEFT JOIN acct_rate a ON a.account_rk = s.account_rk
WHERE s.on_date = DATE '2023-12-31'
