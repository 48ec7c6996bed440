-- Reference result of the layer reconciliation report.
WITH ds AS (
  SELECT source_table_name AS dataset, max(bronze_table_name) AS bronze_name, max(silver_table_name) AS silver_name,
         max(is_gold_enable) AS is_gold_enable
  FROM pipeline_config WHERE process_name = 'acct_master' AND interface_active = 'Y' GROUP BY source_table_name
),
au AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table, layer ORDER BY start_time DESC, audit_id DESC) AS rn
    FROM load_audit WHERE process_name = 'acct_master' AND lower(execution_status) <> 'started') WHERE rn = 1
),
c AS (
  SELECT ds.dataset, la.source_count, la.target_count AS landing_count, br.target_count AS bronze_count,
         si.target_count AS silver_count, go.target_count AS gold_count,
         coalesce(ds.is_gold_enable IN ('y', 'Y'), false) AS gold_checked
  FROM ds
  LEFT JOIN au la ON la.layer = 'landing' AND la.source_table = ds.dataset
  LEFT JOIN au br ON br.layer = 'bronze' AND br.source_table = ds.dataset
  LEFT JOIN au si ON si.layer = 'silver' AND si.source_table = ds.bronze_name
  LEFT JOIN au go ON go.layer = 'gold' AND go.source_table = ds.silver_name
),
v AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(source_count = landing_count, false) THEN NULL ELSE 'source_landing' END,
      CASE WHEN coalesce(landing_count = bronze_count, false) THEN NULL ELSE 'landing_bronze' END,
      CASE WHEN coalesce(bronze_count = silver_count, false) THEN NULL ELSE 'bronze_silver' END,
      CASE WHEN NOT gold_checked OR coalesce(silver_count = gold_count, false) THEN NULL ELSE 'silver_gold' END],
      lambda x: x IS NOT NULL) AS summary
  FROM c
)
SELECT dataset, source_count, landing_count, bronze_count, silver_count, gold_count, gold_checked, summary,
       CASE WHEN source_count IS NULL OR landing_count IS NULL OR bronze_count IS NULL OR silver_count IS NULL
                 OR (gold_checked AND gold_count IS NULL) THEN 'missing'
            WHEN len(summary) > 0 THEN 'failed' ELSE 'passed' END AS status
FROM v
