-- Daily closing balances for 2024: the opening rows unchanged, then every
-- valid account-day, each adding that day's signed turnover (by the type of
-- the valid version with the latest start) to the previous row's balance.
WITH turnover AS (
    {account_turnover}
), opening AS (
    {opening_balance}
), spine AS (
    SELECT account_rk, on_date, arg_max(char_type, data_actual_date) AS char_type
    FROM (
        SELECT a.account_rk, a.char_type, a.data_actual_date, CAST(d.d AS DATE) AS on_date
        FROM md_account_d a,
             generate_series(GREATEST(a.data_actual_date, DATE '2024-01-01'),
                             LEAST(a.data_actual_end_date, DATE '2024-12-31'), INTERVAL 1 DAY) AS d(d)
        WHERE a.data_actual_date <= DATE '2024-12-31' AND a.data_actual_end_date >= DATE '2024-01-01'
    ) x
    GROUP BY account_rk, on_date
), moves AS (
    SELECT s.account_rk, s.on_date,
           CASE s.char_type
               WHEN 'А' THEN COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0)
               WHEN 'П' THEN COALESCE(t.credit_amount, 0) - COALESCE(t.debet_amount, 0)
               ELSE error('unknown account type')
           END AS delta,
           CASE s.char_type
               WHEN 'А' THEN COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0)
               WHEN 'П' THEN COALESCE(t.credit_amount_rub, 0) - COALESCE(t.debet_amount_rub, 0)
               ELSE error('unknown account type')
           END AS delta_rub
    FROM spine s LEFT JOIN turnover t ON t.account_rk = s.account_rk AND t.on_date = s.on_date
), rolled AS (
    SELECT m.on_date, m.account_rk,
           CAST(COALESCE(o.balance_out, 0)
                + SUM(m.delta) OVER (PARTITION BY m.account_rk ORDER BY m.on_date ROWS UNBOUNDED PRECEDING)
                AS DECIMAL(23,8)) AS balance_out,
           CAST(COALESCE(o.balance_out_rub, 0)
                + SUM(m.delta_rub) OVER (PARTITION BY m.account_rk ORDER BY m.on_date ROWS UNBOUNDED PRECEDING)
                AS DECIMAL(23,8)) AS balance_out_rub
    FROM moves m LEFT JOIN opening o ON o.account_rk = m.account_rk
)
SELECT on_date, account_rk, balance_out, balance_out_rub FROM opening
UNION ALL
SELECT on_date, account_rk, balance_out, balance_out_rub FROM rolled
