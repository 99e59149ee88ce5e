-- Daily balances under the legacy rule: the signed movement of the account's
-- earliest 2024 turnover row is applied on every day of each run of
-- consecutive valid days, on top of the opening balance only when the run
-- starts right after the opening row; accounts without turnover stay at 0.
WITH t AS (
    {account_turnover}
), o AS (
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
), first_t AS (
    SELECT account_rk,
           arg_min(debet_amount, on_date) AS d, arg_min(credit_amount, on_date) AS c,
           arg_min(debet_amount_rub, on_date) AS dr, arg_min(credit_amount_rub, on_date) AS cr
    FROM t WHERE on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY account_rk
), s AS (
    SELECT sp.account_rk, sp.on_date, f.account_rk IS NOT NULL AS has_turn,
           CASE WHEN f.account_rk IS NULL THEN 0
                WHEN sp.char_type = 'А' THEN f.d - f.c WHEN sp.char_type = 'П' THEN f.c - f.d
                ELSE error('unknown account type') END AS delta,
           CASE WHEN f.account_rk IS NULL THEN 0
                WHEN sp.char_type = 'А' THEN f.dr - f.cr WHEN sp.char_type = 'П' THEN f.cr - f.dr
                ELSE error('unknown account type') END AS delta_rub,
           sp.on_date - CAST(row_number() OVER (PARTITION BY sp.account_rk ORDER BY sp.on_date) AS INTEGER) AS grp
    FROM spine sp LEFT JOIN first_t f ON f.account_rk = sp.account_rk
), r AS (
    SELECT s.*,
           MIN(on_date) OVER (PARTITION BY account_rk, grp) AS run_start,
           SUM(delta) OVER (PARTITION BY account_rk, grp ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS cum,
           SUM(delta_rub) OVER (PARTITION BY account_rk, grp ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS cum_rub,
           FIRST_VALUE(delta) OVER (PARTITION BY account_rk, grp ORDER BY on_date) AS d1,
           FIRST_VALUE(delta_rub) OVER (PARTITION BY account_rk, grp ORDER BY on_date) AS d1_rub
    FROM s
)
SELECT on_date, account_rk, balance_out, balance_out_rub FROM o
UNION ALL
SELECT r.on_date, r.account_rk,
       CAST(CASE WHEN NOT r.has_turn THEN 0
                 WHEN o.on_date IS NOT NULL AND o.on_date = r.run_start - 1 THEN COALESCE(o.balance_out, 0) + r.cum
                 ELSE r.cum - r.d1 END AS DECIMAL(23,8)),
       CAST(CASE WHEN NOT r.has_turn THEN 0
                 WHEN o.on_date IS NOT NULL AND o.on_date = r.run_start - 1 THEN COALESCE(o.balance_out_rub, 0) + r.cum_rub
                 ELSE r.cum_rub - r.d1_rub END AS DECIMAL(23,8))
FROM r LEFT JOIN o ON o.account_rk = r.account_rk
