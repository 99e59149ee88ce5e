-- Postings whose legs differ after rounding each amount to 2 places.
WITH r AS (
    SELECT *, ROUND(CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)), 2) AS d, ROUND(CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)), 2) AS c
    FROM ft_posting_f WHERE debet_amount IS NOT NULL AND credit_amount IS NOT NULL
)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CAST(d - c AS DECIMAL(23,8)) AS difference
FROM r WHERE d <> c
