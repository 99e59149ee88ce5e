-- The version with the greatest start of every account.
SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn FROM md_account_d)
WHERE rn = 1
