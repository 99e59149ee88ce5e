-- Each ledger account's single shared account type, else N.
WITH members AS (
    SELECT DISTINCT account_rk, SUBSTRING(account_number, 1, 5) AS ledger_account FROM md_account_d
), t AS (
    SELECT m.ledger_account, COUNT(DISTINCT a.char_type) AS nt, MIN(a.char_type) AS ct, COUNT(DISTINCT m.account_rk) AS n
    FROM members m JOIN md_account_d a ON a.account_rk = m.account_rk GROUP BY 1
)
SELECT l.ledger_account, CASE WHEN t.nt = 1 THEN t.ct ELSE 'N' END AS characteristic, COALESCE(t.n, 0) AS n_accounts
FROM (SELECT DISTINCT CAST(ledger_account AS VARCHAR) AS ledger_account FROM md_ledger_account_s) l
LEFT JOIN t ON t.ledger_account = l.ledger_account
