-- Reference result of the activated accounts report.
SELECT cust_acct_id, cust_acct_name, acct_classification AS acct_class, status,
       update_activestatus AS active_status_update, sales_curmth
FROM accounts
WHERE acct_classification IN ('003', '004', '005') AND upper(status) = 'ACTIVE' AND update_activestatus IS NOT NULL
  AND cust_chn_id <> '989'
