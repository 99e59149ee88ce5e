-- Signed movement of each 2024 turnover row by the type valid that day.
WITH t AS (
    {account_turnover}
), typed AS (
    SELECT t.on_date, t.account_rk, any_value(t.debet_amount) AS d, any_value(t.credit_amount) AS c,
           any_value(t.debet_amount_rub) AS dr, any_value(t.credit_amount_rub) AS cr,
           arg_max(a.char_type, a.data_actual_date) AS char_type
    FROM t JOIN md_account_d a
      ON a.account_rk = t.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE t.on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY t.on_date, t.account_rk
)
SELECT on_date, account_rk, char_type,
       CAST(CASE char_type WHEN 'А' THEN d - c WHEN 'П' THEN c - d ELSE error('unknown account type') END AS DECIMAL(23,8)) AS movement,
       CAST(CASE char_type WHEN 'А' THEN dr - cr WHEN 'П' THEN cr - dr ELSE error('unknown account type') END AS DECIMAL(23,8)) AS movement_rub
FROM typed
