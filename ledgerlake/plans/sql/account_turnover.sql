-- Daily turnover per account: sums of 8-place amounts per side, kept when a
-- side is positive, converted at the highest rate valid that day over the
-- account's snapshot currencies (1 when none).
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)) AS credit, CAST(NULL AS DECIMAL(23,8)) AS debit
    FROM ft_posting_f
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8))
    FROM ft_posting_f
), sums AS (
    SELECT on_date, account_rk,
           CAST(COALESCE(SUM(credit), 0) AS DECIMAL(23,8)) AS credit_amount,
           CAST(COALESCE(SUM(debit), 0) AS DECIMAL(23,8)) AS debet_amount
    FROM legs GROUP BY on_date, account_rk
), kept AS (
    SELECT * FROM sums WHERE credit_amount > 0 OR debet_amount > 0
), pairs AS (
    SELECT DISTINCT account_rk, currency_rk FROM ft_balance_f WHERE currency_rk IS NOT NULL
), day_rate AS (
    SELECT k.on_date, k.account_rk, MAX(CAST(CAST(r.reduced_cource AS VARCHAR) AS DECIMAL(14,8))) AS rate
    FROM kept k
    JOIN pairs p ON p.account_rk = k.account_rk
    JOIN md_exchange_rate_d r
      ON r.currency_rk = p.currency_rk
     AND r.reduced_cource IS NOT NULL
     AND k.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    GROUP BY k.on_date, k.account_rk
)
SELECT k.on_date, k.account_rk,
       k.credit_amount,
       CAST(k.credit_amount * CAST(COALESCE(d.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS credit_amount_rub,
       k.debet_amount,
       CAST(k.debet_amount * CAST(COALESCE(d.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS debet_amount_rub
FROM kept k LEFT JOIN day_rate d ON d.on_date = k.on_date AND d.account_rk = k.account_rk
