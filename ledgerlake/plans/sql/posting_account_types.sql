-- Each posting with the types of its accounts valid on the posting date.
WITH days AS (
    SELECT DISTINCT oper_date AS on_date, debet_account_rk AS account_rk FROM ft_posting_f
    UNION
    SELECT DISTINCT oper_date, credit_account_rk FROM ft_posting_f
), typed AS (
    SELECT d.on_date, d.account_rk, arg_max(a.char_type, a.data_actual_date) AS char_type
    FROM days d JOIN md_account_d a
      ON a.account_rk = d.account_rk AND d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY 1, 2
)
SELECT p.oper_date, p.debet_account_rk, p.credit_account_rk, td.char_type AS debet_char_type, tc.char_type AS credit_char_type
FROM ft_posting_f p
LEFT JOIN typed td ON td.on_date = p.oper_date AND td.account_rk = p.debet_account_rk
LEFT JOIN typed tc ON tc.on_date = p.oper_date AND tc.account_rk = p.credit_account_rk
