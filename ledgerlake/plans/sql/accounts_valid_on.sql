-- The version of each account valid on 2024-06-30, latest start first.
SELECT account_rk, arg_max(data_actual_date, data_actual_date) AS data_actual_date,
       arg_max(data_actual_end_date, data_actual_date) AS data_actual_end_date,
       arg_max(account_number, data_actual_date) AS account_number,
       arg_max(char_type, data_actual_date) AS char_type,
       arg_max(currency_rk, data_actual_date) AS currency_rk,
       arg_max(currency_code, data_actual_date) AS currency_code
FROM md_account_d WHERE DATE '2024-06-30' BETWEEN data_actual_date AND data_actual_end_date
GROUP BY account_rk
