-- Postings failing a rule, with the first rule they fail.
WITH known AS (
    SELECT DISTINCT account_rk FROM md_account_d
), c AS (
    SELECT p.*,
        CASE
            WHEN p.credit_amount IS NULL OR p.debet_amount IS NULL THEN 'null_amount'
            WHEN p.oper_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' THEN 'out_of_period'
            WHEN p.debet_account_rk NOT IN (SELECT account_rk FROM known)
              OR p.credit_account_rk NOT IN (SELECT account_rk FROM known) THEN 'unknown_account'
            WHEN NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = p.debet_account_rk
                               AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
              OR NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = p.credit_account_rk
                               AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) THEN 'not_valid'
            WHEN p.credit_amount <= 0 AND p.debet_amount <= 0 THEN 'non_positive'
        END AS reason
    FROM ft_posting_f p
)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, source_file, reason
FROM c WHERE reason IS NOT NULL
