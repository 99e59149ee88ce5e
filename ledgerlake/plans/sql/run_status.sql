-- FAILED when one of a layer's three newest rows is an ERROR.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY log_layer
        ORDER BY log_date DESC, log_level ASC NULLS LAST, log_message ASC NULLS LAST) AS rnk
    FROM audit_log
)
SELECT log_layer, CASE WHEN bool_or(log_level = 'ERROR') THEN 'FAILED' ELSE 'SUCCESS' END AS status
FROM r WHERE rnk <= 3 GROUP BY log_layer
