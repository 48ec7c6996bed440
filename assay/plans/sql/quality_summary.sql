-- Reference result of the quality summary report.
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
)
SELECT 'valid' AS outcome, count(*) FILTER (WHERE len(dq_details) = 0) AS row_count FROM checked
UNION ALL SELECT 'invalid', count(*) FILTER (WHERE len(dq_details) > 0) FROM checked
UNION ALL SELECT 'id_present', count(*) FILTER (WHERE list_contains(dq_details, 'id_present')) FROM checked
UNION ALL SELECT 'amount_numeric', count(*) FILTER (WHERE list_contains(dq_details, 'amount_numeric')) FROM checked
UNION ALL SELECT 'date_valid', count(*) FILTER (WHERE list_contains(dq_details, 'date_valid')) FROM checked
