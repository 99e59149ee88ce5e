-- The raw balance snapshot by column name, dates parsed, one row per input row.
SELECT COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE AS on_date, account_rk, currency_rk, balance_out FROM ft_balance_f
