-- The three newest log rows per layer.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY log_layer
        ORDER BY log_date DESC, log_level ASC NULLS LAST, log_message ASC NULLS LAST) AS rnk
    FROM audit_log
)
SELECT log_layer, CAST(rnk AS INTEGER) AS rank, log_level, log_date, log_message FROM r WHERE rnk <= 3
