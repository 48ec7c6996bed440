WITH pad AS (
    SELECT 'a' AS part, profit_center AS pc, fiscal_yr_period AS p, gross_profit AS g FROM profit_lines
    UNION ALL
    SELECT 'd7', pc, p, g FROM (
        SELECT CASE WHEN length(profit_center) < 10 THEN lpad(profit_center, 10, '0') ELSE profit_center END AS pc,
               fiscal_yr_period AS p, gross_profit AS g,
               row_number() OVER (PARTITION BY pc, fiscal_yr_period, cust_acct_id ORDER BY submitted_at DESC NULLS LAST, forecast_id DESC) AS r
        FROM forecast_detail WHERE upper(scenario) = 'FORECAST') WHERE r = 1
    UNION ALL
    SELECT 'd17', pc, p, g FROM (
        SELECT CASE WHEN length(profit_center) < 10 THEN lpad(profit_center, 10, '0') ELSE profit_center END AS pc,
               fiscal_yr_period AS p, gross_profit AS g,
               row_number() OVER (PARTITION BY pc, fiscal_yr_period ORDER BY submitted_at DESC NULLS LAST, forecast_id DESC) AS r
        FROM forecast_summary WHERE upper(scenario) = 'FORECAST') WHERE r = 1
), sums AS (
    SELECT CASE WHEN length(pc) < 10 THEN lpad(pc, 10, '0') ELSE pc END AS profit_center, p AS fiscal_yr_period,
           sum(coalesce(g, 0)) FILTER (part = 'a') AS actual,
           sum(coalesce(g, 0)) FILTER (part = 'd7') AS day7_forecast,
           sum(coalesce(g, 0)) FILTER (part = 'd17') AS day17_forecast
    FROM pad GROUP BY 1, 2
)
SELECT *, actual - day7_forecast AS day7_gap, actual - day17_forecast AS day17_gap FROM sums
