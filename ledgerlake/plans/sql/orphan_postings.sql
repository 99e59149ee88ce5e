-- Posting accounts that have no row in the account table.
WITH legs AS (
    SELECT debet_account_rk AS account_rk, 1 AS d, 0 AS c, oper_date FROM ft_posting_f
    UNION ALL
    SELECT credit_account_rk, 0, 1, oper_date FROM ft_posting_f
)
SELECT account_rk, CAST(SUM(d) AS BIGINT) AS debit_legs, CAST(SUM(c) AS BIGINT) AS credit_legs,
       MIN(oper_date) AS first_oper_date, MAX(oper_date) AS last_oper_date
FROM legs
WHERE account_rk NOT IN (SELECT account_rk FROM md_account_d)
GROUP BY account_rk
