WITH active AS (SELECT * FROM pipeline_config WHERE interface_active = 'Y'),
watched AS (
    SELECT process_name, 'landing' AS layer, source_table_name AS source_table FROM active
    UNION SELECT process_name, 'bronze', source_table_name FROM active
    UNION SELECT process_name, 'silver', bronze_table_name FROM active
    UNION SELECT process_name, 'gold', silver_table_name FROM active WHERE is_gold_enable IN ('y', 'Y')
), runs AS (
    SELECT w.*, lower(a.execution_status) AS status, a.start_time, a.audit_id, a.source_count - a.target_count AS lost
    FROM watched w LEFT JOIN load_audit a ON a.process_name = w.process_name AND a.layer = w.layer
        AND a.source_table = w.source_table AND lower(a.execution_status) <> 'started'
), marked AS (
    SELECT *, max(CASE WHEN status = 'succeeded' THEN (start_time, audit_id) END) OVER (PARTITION BY process_name, layer, source_table) AS last
    FROM runs
), sums AS (
    SELECT process_name, layer, source_table, count(audit_id) AS runs, max(start_time) FILTER (status = 'succeeded') AS last_success,
           count(*) FILTER (status = 'failed' AND (last IS NULL OR (start_time, audit_id) > last)) AS failed_since,
           coalesce(sum(lost) FILTER (status = 'succeeded' AND lost > 0), 0)::BIGINT AS lost_rows
    FROM marked GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN last_success IS NULL THEN 'never loaded' WHEN failed_since > 0 THEN 'failing' ELSE 'loaded' END AS state FROM sums
