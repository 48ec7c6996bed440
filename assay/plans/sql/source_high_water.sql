-- Reference result of the source high water report.
SELECT 'dttm_stamp_sec' AS column_name, strftime(max(dttm_stamp_sec) AT TIME ZONE 'UTC', '%Y-%m-%d') AS high_water
FROM profit_lines
