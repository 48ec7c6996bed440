SELECT dataset, silver_rows, gold_rows, CASE WHEN silver_rows = gold_rows THEN 'passed' ELSE 'failed' END AS status
FROM (
    SELECT 'DAY_7_FORECAST' AS dataset, count(src_load_dt_silver) AS silver_rows, count(src_load_dt_gold) AS gold_rows FROM forecast_detail
    UNION ALL
    SELECT 'DAY_17_FORECAST', count(src_load_dt_silver), count(src_load_dt_gold) FROM forecast_summary
)
