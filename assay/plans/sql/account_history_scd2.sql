-- Reference result of the account history scd2 report.
WITH bronze AS (
  SELECT file_path AS input_file_name, line_no, change_type, cust_acct_id, cust_acct_name, status, acct_classification,
         cust_chn_id, national_grp_cd, phs_340b_id, sales_amt, changed_on, arrived_at
  FROM landing_feed WHERE pipeline_name = 'acct_feed'
),
checked AS (
  SELECT *,
    list_filter([CASE WHEN coalesce(length(trim(cust_acct_id)) > 0, false) THEN NULL ELSE 'id_present' END,
                 CASE WHEN sales_amt IS NULL OR regexp_full_match(sales_amt, '-?[0-9]+(\.[0-9]+)?') THEN NULL ELSE 'amount_numeric' END,
                 CASE WHEN coalesce(regexp_full_match(changed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    AND try_strptime(changed_on, '%Y-%m-%d') IS NOT NULL, false)
                      THEN NULL ELSE 'date_valid' END], lambda x: x IS NOT NULL) AS dq_details
  FROM bronze
), silver AS (
  SELECT change_type, cust_acct_id, cust_acct_name, status, acct_classification, cust_chn_id, national_grp_cd,
         phs_340b_id, sales_amt, changed_on, input_file_name, arrived_at, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY change_type, cust_acct_id, cust_acct_name, status, acct_classification,
                                 cust_chn_id, national_grp_cd, phs_340b_id, sales_amt, changed_on
                                 ORDER BY arrived_at, input_file_name, line_no) AS rn
    FROM checked WHERE len(dq_details) = 0) WHERE rn = 1
),
daily AS (
  SELECT * FROM (
    SELECT trim(cust_acct_id) AS k, CAST(changed_on AS DATE) AS d, upper(change_type) AS op, cust_acct_name, status,
           acct_classification, cust_chn_id, national_grp_cd, phs_340b_id,
           row_number() OVER (PARTITION BY trim(cust_acct_id), CAST(changed_on AS DATE)
                              ORDER BY arrived_at DESC, input_file_name DESC, line_no DESC) AS rn
    FROM silver WHERE upper(change_type) IN ('I', 'U', 'D')) WHERE rn = 1
),
marked AS (
  SELECT *, op <> 'D' AND (lag(op) OVER w IS NULL OR lag(op) OVER w = 'D'
        OR (lag(cust_acct_name) OVER w IS DISTINCT FROM cust_acct_name)
        OR (lag(status) OVER w IS DISTINCT FROM status)
        OR (lag(acct_classification) OVER w IS DISTINCT FROM acct_classification)
        OR (lag(cust_chn_id) OVER w IS DISTINCT FROM cust_chn_id)
        OR (lag(national_grp_cd) OVER w IS DISTINCT FROM national_grp_cd)
        OR (lag(phs_340b_id) OVER w IS DISTINCT FROM phs_340b_id)) AS opens
  FROM daily WINDOW w AS (PARTITION BY k ORDER BY d)
),
ev AS (
  SELECT *, lead(d) OVER (PARTITION BY k ORDER BY d) AS nxt FROM marked WHERE opens OR op = 'D'
)
SELECT k AS cust_acct_id, CAST(row_number() OVER (PARTITION BY k ORDER BY d) AS INTEGER) AS obj_vrs, cust_acct_name,
       status, acct_classification, cust_chn_id, national_grp_cd, phs_340b_id, d AS effective_date,
       coalesce(nxt, DATE '9999-12-31') AS expiration_date,
       CASE WHEN nxt IS NULL THEN 'Y' ELSE 'N' END AS curr_flg
FROM ev WHERE opens
