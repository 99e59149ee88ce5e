-- Every account-day of 2024 covered by a version, typed by the latest valid start.
SELECT account_rk, on_date, arg_max(char_type, data_actual_date) AS char_type,
       arg_max(currency_code, data_actual_date) AS currency_code
FROM (
    SELECT a.*, CAST(d.d AS DATE) AS on_date
    FROM md_account_d a,
         generate_series(GREATEST(a.data_actual_date, DATE '2024-01-01'),
                         LEAST(a.data_actual_end_date, DATE '2024-12-31'), INTERVAL 1 DAY) AS d(d)
    WHERE a.data_actual_date <= DATE '2024-12-31' AND a.data_actual_end_date >= DATE '2024-01-01'
) x
GROUP BY account_rk, on_date
