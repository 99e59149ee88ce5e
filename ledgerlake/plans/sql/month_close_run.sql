-- The re-imported report copy equals the January trial balance.
WITH tb AS (
    {trial_balance}
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       balance_in_total, turn_deb_total, turn_cre_total, balance_out_total
FROM tb
