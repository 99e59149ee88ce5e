-- Distinct (day, account) pairs touched by a posting on either side.
SELECT oper_date, debet_account_rk AS account_rk FROM ft_posting_f
UNION
SELECT oper_date, credit_account_rk FROM ft_posting_f
