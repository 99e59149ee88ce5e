-- Per-account activity over both legs; a self-posting counts once.
WITH legs AS (
    SELECT debet_account_rk AS account_rk, credit_account_rk AS other_rk, 'debit' AS side,
           CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) AS amount, oper_date FROM ft_posting_f
    UNION ALL
    SELECT credit_account_rk, debet_account_rk, 'credit', CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)), oper_date FROM ft_posting_f
)
SELECT account_rk,
       COUNT(*) FILTER (WHERE NOT (account_rk = other_rk AND side = 'credit')) AS postings,
       MIN(oper_date) AS first_oper_date, MAX(oper_date) AS last_oper_date,
       CAST(COALESCE(SUM(amount) FILTER (WHERE side = 'debit'), 0) AS DECIMAL(23,8)) AS debit_total,
       CAST(COALESCE(SUM(amount) FILTER (WHERE side = 'credit'), 0) AS DECIMAL(23,8)) AS credit_total,
       COUNT(DISTINCT other_rk) FILTER (WHERE other_rk <> account_rk) AS counterparties
FROM legs GROUP BY account_rk
