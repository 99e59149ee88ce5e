-- Profile of every delivered posting file.
SELECT source_file, COUNT(*) AS rows, MIN(oper_date) AS first_oper_date, MAX(oper_date) AS last_oper_date,
       MIN(loaded_at) AS first_loaded_at,
       COUNT(*) FILTER (WHERE credit_amount IS NULL OR debet_amount IS NULL) AS null_amount_rows,
       COUNT(*) FILTER (WHERE credit_account_rk = debet_account_rk) AS self_postings
FROM ft_posting_f GROUP BY source_file
