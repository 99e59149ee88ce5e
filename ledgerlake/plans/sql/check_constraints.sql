-- Rule violations of every raw extract: required values, text lengths,
-- unparsable snapshot dates and repeated keys (dates compared as parsed).
WITH v AS (
    SELECT 'ft_balance_f' AS table_name, 'not_null' AS rule, 'on_date' AS column_name, COUNT(*) FILTER (WHERE on_date IS NULL) AS violations FROM ft_balance_f
    UNION ALL
    SELECT 'ft_balance_f' AS table_name, 'not_null' AS rule, 'account_rk' AS column_name, COUNT(*) FILTER (WHERE account_rk IS NULL) AS violations FROM ft_balance_f
    UNION ALL
    SELECT 'ft_balance_f', 'bad_date', 'on_date', COUNT(*) FILTER (WHERE on_date IS NOT NULL AND COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE IS NULL) FROM ft_balance_f
    UNION ALL
    SELECT 'ft_balance_f', 'duplicate_key', 'on_date,account_rk', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT COALESCE(TRY_STRPTIME(TRIM(on_date), '%d.%m.%Y'), TRY_STRPTIME(TRIM(on_date), '%Y-%m-%d'))::DATE AS on_date, account_rk FROM ft_balance_f) WHERE on_date IS NOT NULL GROUP BY on_date, account_rk HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'oper_date' AS column_name, COUNT(*) FILTER (WHERE oper_date IS NULL) AS violations FROM ft_posting_f
    UNION ALL
    SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'credit_account_rk' AS column_name, COUNT(*) FILTER (WHERE credit_account_rk IS NULL) AS violations FROM ft_posting_f
    UNION ALL
    SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'debet_account_rk' AS column_name, COUNT(*) FILTER (WHERE debet_account_rk IS NULL) AS violations FROM ft_posting_f
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'data_actual_date' AS column_name, COUNT(*) FILTER (WHERE data_actual_date IS NULL) AS violations FROM md_account_d
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'data_actual_end_date' AS column_name, COUNT(*) FILTER (WHERE data_actual_end_date IS NULL) AS violations FROM md_account_d
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'account_rk' AS column_name, COUNT(*) FILTER (WHERE account_rk IS NULL) AS violations FROM md_account_d
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'account_number' AS column_name, COUNT(*) FILTER (WHERE account_number IS NULL) AS violations FROM md_account_d
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'char_type' AS column_name, COUNT(*) FILTER (WHERE char_type IS NULL) AS violations FROM md_account_d
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'currency_rk' AS column_name, COUNT(*) FILTER (WHERE currency_rk IS NULL) AS violations FROM md_account_d
    UNION ALL
    SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'currency_code' AS column_name, COUNT(*) FILTER (WHERE currency_code IS NULL) AS violations FROM md_account_d
    UNION ALL
    SELECT 'md_account_d', 'max_length', 'account_number', COUNT(*) FILTER (WHERE length(CAST(account_number AS VARCHAR)) > 20) FROM md_account_d
    UNION ALL
    SELECT 'md_account_d', 'max_length', 'char_type', COUNT(*) FILTER (WHERE length(CAST(char_type AS VARCHAR)) > 1) FROM md_account_d
    UNION ALL
    SELECT 'md_account_d', 'max_length', 'currency_code', COUNT(*) FILTER (WHERE length(CAST(currency_code AS VARCHAR)) > 3) FROM md_account_d
    UNION ALL
    SELECT 'md_account_d', 'duplicate_key', 'data_actual_date,account_rk', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT data_actual_date, account_rk FROM md_account_d) GROUP BY data_actual_date, account_rk HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'md_currency_d' AS table_name, 'not_null' AS rule, 'currency_rk' AS column_name, COUNT(*) FILTER (WHERE currency_rk IS NULL) AS violations FROM md_currency_d
    UNION ALL
    SELECT 'md_currency_d' AS table_name, 'not_null' AS rule, 'data_actual_date' AS column_name, COUNT(*) FILTER (WHERE data_actual_date IS NULL) AS violations FROM md_currency_d
    UNION ALL
    SELECT 'md_currency_d', 'max_length', 'currency_code', COUNT(*) FILTER (WHERE length(CAST(currency_code AS VARCHAR)) > 3) FROM md_currency_d
    UNION ALL
    SELECT 'md_currency_d', 'max_length', 'code_iso_char', COUNT(*) FILTER (WHERE length(CAST(code_iso_char AS VARCHAR)) > 3) FROM md_currency_d
    UNION ALL
    SELECT 'md_currency_d', 'duplicate_key', 'data_actual_date,currency_rk', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT data_actual_date, currency_rk FROM md_currency_d) GROUP BY data_actual_date, currency_rk HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'md_exchange_rate_d' AS table_name, 'not_null' AS rule, 'data_actual_date' AS column_name, COUNT(*) FILTER (WHERE data_actual_date IS NULL) AS violations FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_exchange_rate_d' AS table_name, 'not_null' AS rule, 'currency_rk' AS column_name, COUNT(*) FILTER (WHERE currency_rk IS NULL) AS violations FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_exchange_rate_d', 'max_length', 'code_iso_num', COUNT(*) FILTER (WHERE length(CAST(code_iso_num AS VARCHAR)) > 3) FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_exchange_rate_d', 'duplicate_key', 'data_actual_date,currency_rk', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT data_actual_date, currency_rk FROM md_exchange_rate_d) GROUP BY data_actual_date, currency_rk HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'md_ledger_account_s' AS table_name, 'not_null' AS rule, 'ledger_account' AS column_name, COUNT(*) FILTER (WHERE ledger_account IS NULL) AS violations FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s' AS table_name, 'not_null' AS rule, 'start_date' AS column_name, COUNT(*) FILTER (WHERE start_date IS NULL) AS violations FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'max_length', 'chapter', COUNT(*) FILTER (WHERE length(CAST(chapter AS VARCHAR)) > 1) FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'max_length', 'chapter_name', COUNT(*) FILTER (WHERE length(CAST(chapter_name AS VARCHAR)) > 16) FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'max_length', 'section_name', COUNT(*) FILTER (WHERE length(CAST(section_name AS VARCHAR)) > 22) FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'max_length', 'subsection_name', COUNT(*) FILTER (WHERE length(CAST(subsection_name AS VARCHAR)) > 21) FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'max_length', 'ledger1_account_name', COUNT(*) FILTER (WHERE length(CAST(ledger1_account_name AS VARCHAR)) > 47) FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'max_length', 'ledger_account_name', COUNT(*) FILTER (WHERE length(CAST(ledger_account_name AS VARCHAR)) > 153) FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'max_length', 'characteristic', COUNT(*) FILTER (WHERE length(CAST(characteristic AS VARCHAR)) > 1) FROM md_ledger_account_s
    UNION ALL
    SELECT 'md_ledger_account_s', 'duplicate_key', 'ledger_account,start_date', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT ledger_account, start_date FROM md_ledger_account_s) GROUP BY ledger_account, start_date HAVING COUNT(*) > 1)
)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
