-- The year-end revaluation of foreign-currency accounts summed per ledger account.
WITH b AS (
    {daily_balance}
), v AS (
    SELECT b.account_rk, any_value(b.balance_out) AS bo, any_value(b.balance_out_rub) AS br,
           arg_max(a.currency_code, a.data_actual_date) AS cc,
           SUBSTRING(arg_max(a.account_number, a.data_actual_date), 1, 5) AS ledger_account
    FROM b JOIN md_account_d a
      ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE b.on_date = DATE '2024-12-31'
    GROUP BY b.account_rk
), rt AS (
    SELECT s.account_rk, MAX(CAST(CAST(r.reduced_cource AS VARCHAR) AS DECIMAL(14,8))) AS rate
    FROM (SELECT DISTINCT account_rk, currency_rk FROM ft_balance_f WHERE currency_rk IS NOT NULL) s
    JOIN md_exchange_rate_d r ON r.currency_rk = s.currency_rk AND r.reduced_cource IS NOT NULL
     AND DATE '2024-12-31' BETWEEN r.data_actual_date AND r.data_actual_end_date
    GROUP BY 1
), x AS (
    SELECT v.account_rk, v.ledger_account, v.bo, v.br,
           CAST(CAST(COALESCE(v.bo, 0) AS DECIMAL(23,8)) * CAST(COALESCE(rt.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS rv
    FROM v LEFT JOIN rt ON rt.account_rk = v.account_rk
    WHERE v.cc NOT IN ('810', '643')
)
SELECT ledger_account, COUNT(*) AS accounts,
       CAST(SUM(COALESCE(br, 0)) AS DECIMAL(23,8)) AS balance_out_rub,
       CAST(SUM(rv) AS DECIMAL(23,8)) AS revalued_rub,
       CAST(SUM(rv - br) AS DECIMAL(23,8)) AS difference
FROM x GROUP BY ledger_account
