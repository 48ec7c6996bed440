-- Reference result of the non ordering accounts report.
SELECT r.code AS cust_acct_id, a.cust_acct_name, a.cust_chn_id, a.status
FROM ref_lists r LEFT JOIN accounts a ON r.code = a.cust_acct_id
WHERE r.list_name = 'non_ordering'
