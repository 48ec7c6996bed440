-- Reference result of the termed entities report.
SELECT cust_acct_id, cust_acct_name, phs_340b_id, hrsa_term_date, sales_curmth
FROM accounts
WHERE phs_340b_id IS NOT NULL AND hrsa_term_date <> DATE '2024-12-31' AND acct_classification IN ('003', '004', '005')
  AND cust_chn_id <> '989' AND upper(status) = 'ACTIVE'
