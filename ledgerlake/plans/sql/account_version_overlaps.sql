-- Pairs of distinct versions of one account sharing at least one day.
WITH r AS (
    SELECT DISTINCT * FROM md_account_d
), n AS (
    SELECT *, row_number() OVER (ORDER BY account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code) AS id FROM r
)
SELECT a.account_rk, a.data_actual_date AS first_start, b.data_actual_date AS second_start,
       CAST(datediff('day', GREATEST(a.data_actual_date, b.data_actual_date),
                     LEAST(a.data_actual_end_date, b.data_actual_end_date)) + 1 AS INTEGER) AS overlap_days
FROM n a JOIN n b ON a.account_rk = b.account_rk AND a.id <> b.id
 AND GREATEST(a.data_actual_date, b.data_actual_date) <= LEAST(a.data_actual_end_date, b.data_actual_end_date)
 AND (a.data_actual_date < b.data_actual_date OR (a.data_actual_date = b.data_actual_date AND a.id < b.id))
