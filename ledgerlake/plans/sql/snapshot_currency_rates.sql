-- Distinct rate rows of currencies named by the balance snapshot.
SELECT DISTINCT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num
FROM md_exchange_rate_d
WHERE currency_rk IN (SELECT currency_rk FROM ft_balance_f WHERE currency_rk IS NOT NULL)
