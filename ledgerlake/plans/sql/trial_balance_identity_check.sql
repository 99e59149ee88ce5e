-- The accounting identity on the single-type rows of the January report.
WITH tb AS (
    {trial_balance}
), e AS (
    SELECT ledger_account, characteristic, balance_out_total,
           CAST(CASE WHEN characteristic = 'А' THEN balance_in_total + turn_deb_total - turn_cre_total
                     ELSE balance_in_total - turn_deb_total + turn_cre_total END AS DECIMAL(23,8)) AS expected_total
    FROM tb WHERE characteristic IN ('А', 'П')
)
SELECT ledger_account, characteristic, balance_out_total, expected_total,
       CAST(balance_out_total - expected_total AS DECIMAL(23,8)) AS difference,
       balance_out_total - expected_total = 0 AS holds
FROM e
