-- Accounts valid on 2024-12-31 with no posting from 2024-07-05 to 2024-12-31.
WITH legs AS (
    SELECT debet_account_rk AS a, oper_date FROM ft_posting_f
    UNION ALL
    SELECT credit_account_rk, oper_date FROM ft_posting_f
), open_accounts AS (
    SELECT DISTINCT account_rk FROM md_account_d
    WHERE DATE '2024-12-31' BETWEEN data_actual_date AND data_actual_end_date
)
SELECT o.account_rk,
       (SELECT MAX(oper_date) FROM legs l WHERE l.a = o.account_rk AND l.oper_date < DATE '2024-07-05') AS last_oper_date
FROM open_accounts o
WHERE NOT EXISTS (
    SELECT 1 FROM legs l WHERE l.a = o.account_rk AND l.oper_date BETWEEN DATE '2024-07-05' AND DATE '2024-12-31'
)
