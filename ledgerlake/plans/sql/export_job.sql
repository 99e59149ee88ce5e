-- The exported report read back as text: plain decimals, ISO dates.
WITH tb AS (
    {trial_balance}
)
SELECT strftime(from_date, '%Y-%m-%d') AS from_date,
       strftime(to_date, '%Y-%m-%d') AS to_date,
       CAST(chapter AS VARCHAR) AS chapter,
       CAST(ledger_account AS VARCHAR) AS ledger_account,
       CAST(characteristic AS VARCHAR) AS characteristic,
       CAST(balance_in_rub AS VARCHAR) AS balance_in_rub,
       CAST(r_balance_in_rub AS VARCHAR) AS r_balance_in_rub,
       CAST(balance_in_val AS VARCHAR) AS balance_in_val,
       CAST(r_balance_in_val AS VARCHAR) AS r_balance_in_val,
       CAST(balance_in_total AS VARCHAR) AS balance_in_total,
       CAST(r_balance_in_total AS VARCHAR) AS r_balance_in_total,
       CAST(turn_deb_rub AS VARCHAR) AS turn_deb_rub,
       CAST(r_turn_deb_rub AS VARCHAR) AS r_turn_deb_rub,
       CAST(turn_deb_val AS VARCHAR) AS turn_deb_val,
       CAST(r_turn_deb_val AS VARCHAR) AS r_turn_deb_val,
       CAST(turn_deb_total AS VARCHAR) AS turn_deb_total,
       CAST(r_turn_deb_total AS VARCHAR) AS r_turn_deb_total,
       CAST(turn_cre_rub AS VARCHAR) AS turn_cre_rub,
       CAST(r_turn_cre_rub AS VARCHAR) AS r_turn_cre_rub,
       CAST(turn_cre_val AS VARCHAR) AS turn_cre_val,
       CAST(r_turn_cre_val AS VARCHAR) AS r_turn_cre_val,
       CAST(turn_cre_total AS VARCHAR) AS turn_cre_total,
       CAST(r_turn_cre_total AS VARCHAR) AS r_turn_cre_total,
       CAST(balance_out_rub AS VARCHAR) AS balance_out_rub,
       CAST(r_balance_out_rub AS VARCHAR) AS r_balance_out_rub,
       CAST(balance_out_val AS VARCHAR) AS balance_out_val,
       CAST(r_balance_out_val AS VARCHAR) AS r_balance_out_val,
       CAST(balance_out_total AS VARCHAR) AS balance_out_total,
       CAST(r_balance_out_total AS VARCHAR) AS r_balance_out_total
FROM tb
