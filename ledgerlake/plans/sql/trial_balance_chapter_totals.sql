-- The January report summed per chapter.
WITH tb AS (
    {trial_balance}
)
SELECT chapter, COUNT(*) AS n_ledgers,
       CAST(SUM(balance_in_total) AS DECIMAL(23,8)) AS balance_in_total,
       CAST(SUM(turn_deb_total) AS DECIMAL(23,8)) AS turn_deb_total,
       CAST(SUM(turn_cre_total) AS DECIMAL(23,8)) AS turn_cre_total,
       CAST(SUM(balance_out_total) AS DECIMAL(23,8)) AS balance_out_total
FROM tb GROUP BY chapter
