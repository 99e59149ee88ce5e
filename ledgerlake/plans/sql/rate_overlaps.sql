-- Pairs of distinct rate rows of one currency sharing at least one day.
WITH r AS (
    SELECT DISTINCT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num
    FROM md_exchange_rate_d
    WHERE data_actual_end_date IS NOT NULL AND data_actual_date <= data_actual_end_date
), n AS (
    SELECT *, row_number() OVER (ORDER BY currency_rk, data_actual_date, data_actual_end_date, reduced_cource, code_iso_num) AS id FROM r
)
SELECT a.currency_rk, a.data_actual_date AS first_start, b.data_actual_date AS second_start,
       CAST(datediff('day', GREATEST(a.data_actual_date, b.data_actual_date),
                     LEAST(a.data_actual_end_date, b.data_actual_end_date)) + 1 AS INTEGER) AS overlap_days,
       a.reduced_cource AS first_rate, b.reduced_cource AS second_rate
FROM n a JOIN n b ON a.currency_rk = b.currency_rk AND a.id <> b.id
 AND GREATEST(a.data_actual_date, b.data_actual_date) <= LEAST(a.data_actual_end_date, b.data_actual_end_date)
 AND (a.data_actual_date < b.data_actual_date
      OR (a.data_actual_date = b.data_actual_date
          AND (COALESCE(a.reduced_cource, -1e308) < COALESCE(b.reduced_cource, -1e308)
               OR (a.reduced_cource IS NOT DISTINCT FROM b.reduced_cource AND a.id < b.id))))
