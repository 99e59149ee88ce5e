-- Accounts with a version valid on 2023-12-31 and no snapshot row dated that day.
WITH v AS (
    SELECT account_rk, arg_max(account_number, data_actual_date) AS account_number,
           arg_max(char_type, data_actual_date) AS char_type, arg_max(currency_code, data_actual_date) AS currency_code
    FROM md_account_d WHERE DATE '2023-12-31' BETWEEN data_actual_date AND data_actual_end_date
    GROUP BY account_rk
), snap AS (
    SELECT DISTINCT account_rk FROM ft_balance_f
    WHERE COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE = DATE '2023-12-31'
)
SELECT account_rk, account_number, char_type, currency_code FROM v WHERE account_rk NOT IN (SELECT account_rk FROM snap)
