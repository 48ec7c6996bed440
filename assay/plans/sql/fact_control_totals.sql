-- Reference result of the fact control totals report.
WITH t AS (
  SELECT fiscal_yr,
         coalesce(sum(gross_profit) FILTER (WHERE src_load_dt_raw IS NOT NULL), 0) AS raw_gp,
         coalesce(sum(gross_profit) FILTER (WHERE src_load_dt_bex IS NOT NULL), 0) AS bex_gp,
         coalesce(sum(net_sls) FILTER (WHERE src_load_dt_raw IS NOT NULL), 0) AS raw_ns,
         coalesce(sum(net_sls) FILTER (WHERE src_load_dt_bex IS NOT NULL), 0) AS bex_ns
  FROM profit_lines GROUP BY fiscal_yr
)
SELECT fiscal_yr, 'gross_profit' AS measure, CAST(raw_gp AS DECIMAL(38, 2)) AS raw_total,
       CAST(bex_gp AS DECIMAL(38, 2)) AS bex_total, CAST(raw_gp - bex_gp AS DECIMAL(38, 2)) AS difference,
       CASE WHEN raw_gp = bex_gp THEN 'passed' ELSE 'failed' END AS status FROM t
UNION ALL
SELECT fiscal_yr, 'net_sls', CAST(raw_ns AS DECIMAL(38, 2)), CAST(bex_ns AS DECIMAL(38, 2)),
       CAST(raw_ns - bex_ns AS DECIMAL(38, 2)), CASE WHEN raw_ns = bex_ns THEN 'passed' ELSE 'failed' END FROM t
