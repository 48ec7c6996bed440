-- Reference result of the bronze to silver report.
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
)
SELECT change_type, cust_acct_id, cust_acct_name, status, acct_classification, cust_chn_id, national_grp_cd,
       phs_340b_id, sales_amt, changed_on, input_file_name,
       md5(coalesce(change_type, 'null') || coalesce(cust_acct_id, 'null') || coalesce(cust_acct_name, 'null')
           || coalesce(status, 'null') || coalesce(acct_classification, 'null') || coalesce(cust_chn_id, 'null')
           || coalesce(national_grp_cd, 'null') || coalesce(phs_340b_id, 'null') || coalesce(sales_amt, 'null')
           || coalesce(changed_on, 'null')) AS record_hash
FROM silver
