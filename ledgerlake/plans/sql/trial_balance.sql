-- Trial balance for January 2024 (report date 2024-02-01): one row per ledger
-- account, each account placed once by its latest version starting by
-- 2024-01-31, summed local / foreign / total, with amounts in thousands.
WITH balances AS (
    {daily_balance}
), turnover AS (
    {account_turnover}
), placed AS (
    SELECT account_rk,
           SUBSTRING(arg_max(account_number, data_actual_date), 1, 5) AS ledger_account,
           arg_max(currency_code, data_actual_date) IN ('810', '643') AS is_local
    FROM md_account_d WHERE data_actual_date <= DATE '2024-01-31'
    GROUP BY account_rk
), measures AS (
    SELECT account_rk, balance_out_rub AS bi, NULL AS td, NULL AS tc, NULL AS bo
    FROM balances WHERE on_date = DATE '2023-12-31'
    UNION ALL
    SELECT account_rk, NULL, debet_amount_rub, credit_amount_rub, NULL
    FROM turnover WHERE on_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
    UNION ALL
    SELECT account_rk, NULL, NULL, NULL, balance_out_rub
    FROM balances WHERE on_date = DATE '2024-01-31'
), sums AS (
    SELECT p.ledger_account,
           SUM(CASE WHEN p.is_local THEN bi END) AS balance_in_rub,
           SUM(CASE WHEN NOT p.is_local THEN bi END) AS balance_in_val,
           SUM(bi) AS balance_in_total,
           SUM(CASE WHEN p.is_local THEN td END) AS turn_deb_rub,
           SUM(CASE WHEN NOT p.is_local THEN td END) AS turn_deb_val,
           SUM(td) AS turn_deb_total,
           SUM(CASE WHEN p.is_local THEN tc END) AS turn_cre_rub,
           SUM(CASE WHEN NOT p.is_local THEN tc END) AS turn_cre_val,
           SUM(tc) AS turn_cre_total,
           SUM(CASE WHEN p.is_local THEN bo END) AS balance_out_rub,
           SUM(CASE WHEN NOT p.is_local THEN bo END) AS balance_out_val,
           SUM(bo) AS balance_out_total
    FROM measures m JOIN placed p ON p.account_rk = m.account_rk
    GROUP BY p.ledger_account
), members AS (
    SELECT DISTINCT account_rk, SUBSTRING(account_number, 1, 5) AS ledger_account FROM md_account_d
), chars AS (
    SELECT m.ledger_account,
           CASE WHEN COUNT(DISTINCT a.char_type) = 1 THEN MIN(a.char_type) ELSE 'N' END AS characteristic
    FROM members m JOIN md_account_d a ON a.account_rk = m.account_rk
    GROUP BY m.ledger_account
), chart AS (
    SELECT CAST(ledger_account AS VARCHAR) AS ledger_account, arg_max(chapter, start_date) AS chapter
    FROM md_ledger_account_s GROUP BY ledger_account
), z AS (
    SELECT c.ledger_account, c.chapter, COALESCE(ch.characteristic, 'N') AS characteristic,
           CAST(COALESCE(s.balance_in_rub, 0) AS DECIMAL(23,8)) AS balance_in_rub,
           CAST(COALESCE(s.balance_in_val, 0) AS DECIMAL(23,8)) AS balance_in_val,
           CAST(COALESCE(s.balance_in_total, 0) AS DECIMAL(23,8)) AS balance_in_total,
           CAST(COALESCE(s.turn_deb_rub, 0) AS DECIMAL(23,8)) AS turn_deb_rub,
           CAST(COALESCE(s.turn_deb_val, 0) AS DECIMAL(23,8)) AS turn_deb_val,
           CAST(COALESCE(s.turn_deb_total, 0) AS DECIMAL(23,8)) AS turn_deb_total,
           CAST(COALESCE(s.turn_cre_rub, 0) AS DECIMAL(23,8)) AS turn_cre_rub,
           CAST(COALESCE(s.turn_cre_val, 0) AS DECIMAL(23,8)) AS turn_cre_val,
           CAST(COALESCE(s.turn_cre_total, 0) AS DECIMAL(23,8)) AS turn_cre_total,
           CAST(COALESCE(s.balance_out_rub, 0) AS DECIMAL(23,8)) AS balance_out_rub,
           CAST(COALESCE(s.balance_out_val, 0) AS DECIMAL(23,8)) AS balance_out_val,
           CAST(COALESCE(s.balance_out_total, 0) AS DECIMAL(23,8)) AS balance_out_total
    FROM chart c
    LEFT JOIN sums s ON s.ledger_account = c.ledger_account
    LEFT JOIN chars ch ON ch.ledger_account = c.ledger_account
)
SELECT DATE '2024-01-01' AS from_date, DATE '2024-01-31' AS to_date, chapter, ledger_account, characteristic,
       balance_in_rub, CAST(balance_in_rub * 0.001 AS DECIMAL(23,8)) AS r_balance_in_rub,
       balance_in_val, CAST(balance_in_val * 0.001 AS DECIMAL(23,8)) AS r_balance_in_val,
       balance_in_total, CAST(balance_in_total * 0.001 AS DECIMAL(23,8)) AS r_balance_in_total,
       turn_deb_rub, CAST(turn_deb_rub * 0.001 AS DECIMAL(23,8)) AS r_turn_deb_rub,
       turn_deb_val, CAST(turn_deb_val * 0.001 AS DECIMAL(23,8)) AS r_turn_deb_val,
       turn_deb_total, CAST(turn_deb_total * 0.001 AS DECIMAL(23,8)) AS r_turn_deb_total,
       turn_cre_rub, CAST(turn_cre_rub * 0.001 AS DECIMAL(23,8)) AS r_turn_cre_rub,
       turn_cre_val, CAST(turn_cre_val * 0.001 AS DECIMAL(23,8)) AS r_turn_cre_val,
       turn_cre_total, CAST(turn_cre_total * 0.001 AS DECIMAL(23,8)) AS r_turn_cre_total,
       balance_out_rub, CAST(balance_out_rub * 0.001 AS DECIMAL(23,8)) AS r_balance_out_rub,
       balance_out_val, CAST(balance_out_val * 0.001 AS DECIMAL(23,8)) AS r_balance_out_val,
       balance_out_total, CAST(balance_out_total * 0.001 AS DECIMAL(23,8)) AS r_balance_out_total
FROM z
