-- Two lines for every posting of the year, with the account's number and its balances of that day.
WITH b AS (
    {daily_balance}
), days AS (
    SELECT account_rk, on_date, balance_out AS closing,
           COALESCE(LAG(balance_out) OVER (PARTITION BY account_rk ORDER BY on_date), 0) AS opening
    FROM b
), numbers AS (
    SELECT d.account_rk, d.on_date, arg_max(a.account_number, a.data_actual_date) AS account_number
    FROM days d JOIN md_account_d a
      ON a.account_rk = d.account_rk AND d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY d.account_rk, d.on_date
), lines AS (
    SELECT debet_account_rk AS account_rk, oper_date, 'debit' AS side, credit_account_rk AS counterparty_rk, debet_amount AS amount
    FROM ft_posting_f
    UNION ALL
    SELECT credit_account_rk, oper_date, 'credit', debet_account_rk, credit_amount FROM ft_posting_f
)
SELECT l.account_rk, n.account_number, l.oper_date, l.side, l.counterparty_rk,
       CAST(CAST(l.amount AS VARCHAR) AS DECIMAL(23,8)) AS amount,
       CAST(d.opening AS DECIMAL(23,8)) AS opening_balance, d.closing AS closing_balance
FROM lines l
LEFT JOIN numbers n ON n.account_rk = l.account_rk AND n.on_date = l.oper_date
LEFT JOIN days d ON d.account_rk = n.account_rk AND d.on_date = n.on_date
WHERE l.oper_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
