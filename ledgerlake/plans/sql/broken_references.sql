-- Ids whose parent row is missing or not valid on the day of the row that names it.
WITH r AS (
    SELECT 'ft_posting_f' AS table_name, 'debet_account_rk' AS column_name, 'account' AS parent, CAST(debet_account_rk AS VARCHAR) AS id, oper_date AS day FROM ft_posting_f
    UNION ALL
    SELECT 'ft_posting_f' AS table_name, 'credit_account_rk' AS column_name, 'account' AS parent, CAST(credit_account_rk AS VARCHAR) AS id, oper_date AS day FROM ft_posting_f
    UNION ALL
    SELECT 'ft_balance_f' AS table_name, 'account_rk' AS column_name, 'account' AS parent, CAST(account_rk AS VARCHAR) AS id, COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE AS day FROM ft_balance_f
    UNION ALL
    SELECT 'ft_balance_f' AS table_name, 'currency_rk' AS column_name, 'currency' AS parent, CAST(currency_rk AS VARCHAR) AS id, COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE AS day FROM ft_balance_f
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'currency_rk' AS column_name, 'currency' AS parent, CAST(currency_rk AS VARCHAR) AS id, data_actual_date AS day FROM md_account_d
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'account_number' AS column_name, 'ledger' AS parent, substr(account_number, 1, 5) AS id, data_actual_date AS day FROM md_account_d
    UNION ALL
    SELECT 'md_exchange_rate_d' AS table_name, 'currency_rk' AS column_name, 'currency' AS parent, CAST(currency_rk AS VARCHAR) AS id, data_actual_date AS day FROM md_exchange_rate_d
), p AS (
    SELECT 'account' AS parent, CAST(account_rk AS VARCHAR) AS id, data_actual_date AS first, data_actual_end_date AS last FROM md_account_d
    UNION ALL
    SELECT 'currency', CAST(currency_rk AS VARCHAR), data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL
    SELECT 'ledger', CAST(ledger_account AS VARCHAR), start_date, end_date FROM md_ledger_account_s
)
SELECT table_name, column_name, id,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.parent = r.parent AND p.id = r.id) THEN 'not_valid' ELSE 'unknown' END AS problem,
       COUNT(*) AS broken_rows, MIN(day) AS first_date, MAX(day) AS last_date
FROM r
WHERE id IS NOT NULL AND day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.parent = r.parent AND p.id = r.id AND r.day >= p.first AND (p.last IS NULL OR r.day <= p.last))
GROUP BY ALL
