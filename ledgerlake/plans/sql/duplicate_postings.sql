-- Groups of identical postings with more than one row.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files
FROM ft_posting_f
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
HAVING COUNT(*) > 1
