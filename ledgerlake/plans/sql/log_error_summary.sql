-- Errors and failures per layer and day.
SELECT log_layer, CAST(log_date AS DATE) AS log_day,
       COUNT(*) FILTER (WHERE log_level = 'ERROR') AS errors,
       COUNT(*) FILTER (WHERE log_level = 'FAILED') AS failures,
       MIN(log_date) AS first_error_at
FROM audit_log WHERE log_level IN ('ERROR', 'FAILED')
GROUP BY 1, 2
