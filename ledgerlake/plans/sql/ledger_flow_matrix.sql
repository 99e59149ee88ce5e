-- Monthly postings and rouble debit amounts per debit and credit ledger pair.
WITH p AS (
    SELECT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), days AS (
    SELECT DISTINCT oper_date AS on_date, debet_account_rk AS account_rk FROM p
    UNION
    SELECT DISTINCT oper_date, credit_account_rk FROM p
), led AS (
    SELECT d.on_date, d.account_rk, SUBSTRING(arg_max(a.account_number, a.data_actual_date), 1, 5) AS ledger
    FROM days d JOIN md_account_d a ON a.account_rk = d.account_rk AND a.data_actual_date <= d.on_date
    GROUP BY 1, 2
), rt AS (
    SELECT d.on_date, d.account_rk, MAX(CAST(CAST(r.reduced_cource AS VARCHAR) AS DECIMAL(14,8))) AS rate
    FROM (SELECT DISTINCT oper_date AS on_date, debet_account_rk AS account_rk FROM p) d
    JOIN (SELECT DISTINCT account_rk, currency_rk FROM ft_balance_f WHERE currency_rk IS NOT NULL) s ON s.account_rk = d.account_rk
    JOIN md_exchange_rate_d r ON r.currency_rk = s.currency_rk AND r.reduced_cource IS NOT NULL
     AND d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month, dl.ledger AS debit_ledger, cl.ledger AS credit_ledger,
       COUNT(*) AS postings,
       CAST(SUM(CAST(CAST(CAST(p.debet_amount AS VARCHAR) AS DECIMAL(23,8)) * CAST(COALESCE(rt.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS debit_rub
FROM p
LEFT JOIN led dl ON dl.on_date = p.oper_date AND dl.account_rk = p.debet_account_rk
LEFT JOIN led cl ON cl.on_date = p.oper_date AND cl.account_rk = p.credit_account_rk
LEFT JOIN rt ON rt.on_date = p.oper_date AND rt.account_rk = p.debet_account_rk
GROUP BY 1, 2, 3
