-- Reference result of the fiscal high water report.
SELECT CAST(max(fiscal_yr * 100 + accntng_prd) FILTER (WHERE dttm_stamp_sec IS NOT NULL) AS INTEGER) AS latest_period,
       strftime(max(dttm_stamp_sec) AT TIME ZONE 'UTC', '%Y-%m-%d') AS high_water
FROM profit_lines
