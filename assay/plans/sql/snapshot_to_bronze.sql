-- Reference result of the snapshot to bronze report.
WITH lines AS (SELECT * FROM landing_feed WHERE pipeline_name = 'acct_snapshot'),
latest AS (SELECT file_path FROM lines ORDER BY arrived_at DESC, file_path DESC LIMIT 1)
SELECT file_path AS input_file_name, line_no, change_type, cust_acct_id, cust_acct_name, status, acct_classification,
       cust_chn_id, national_grp_cd, phs_340b_id, sales_amt, changed_on,
       file_path = (SELECT file_path FROM latest) AS is_active
FROM lines
