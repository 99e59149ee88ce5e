-- Turnover booked at another rate than that of the account's own currency.
WITH t AS (
    {account_turnover}
), owned AS (
    SELECT t.on_date, t.account_rk, any_value(t.credit_amount) AS c, any_value(t.credit_amount_rub) AS c_rub,
           any_value(t.debet_amount) AS d, any_value(t.debet_amount_rub) AS d_rub,
           arg_max(a.currency_rk, a.data_actual_date) AS currency_rk
    FROM t JOIN md_account_d a
      ON a.account_rk = t.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE t.on_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY t.on_date, t.account_rk
), rates AS (
    SELECT o.on_date, o.account_rk, MAX(CAST(CAST(r.reduced_cource AS VARCHAR) AS DECIMAL(14,8))) AS rate
    FROM owned o JOIN md_exchange_rate_d r
      ON r.currency_rk = o.currency_rk AND o.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    GROUP BY o.on_date, o.account_rk
), x AS (
    SELECT o.*, CAST(o.c * CAST(COALESCE(r.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS c_due,
           CAST(o.d * CAST(COALESCE(r.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS d_due,
           CASE WHEN o.account_rk IN (SELECT account_rk FROM ft_balance_f WHERE currency_rk IS NOT NULL)
                THEN 'different' ELSE 'missing' END AS cause
    FROM owned o LEFT JOIN rates r ON r.on_date = o.on_date AND r.account_rk = o.account_rk
)
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, currency_rk, cause, COUNT(*) AS account_days,
       CAST(SUM(c_rub + d_rub) AS DECIMAL(23,8)) AS booked_rub, CAST(SUM(c_due + d_due) AS DECIMAL(23,8)) AS expected_rub,
       CAST(SUM(c_rub + d_rub - c_due - d_due) AS DECIMAL(23,8)) AS difference
FROM x WHERE c_rub <> c_due OR d_rub <> d_due
GROUP BY ALL
