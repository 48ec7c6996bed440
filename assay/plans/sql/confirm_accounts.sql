-- Reference result of the confirm accounts report.
SELECT DISTINCT r.code AS ship_to_acct_no, r.detail AS entity_name, r.sub_code AS partner_340b_id,
       a.cust_acct_id, a.cust_acct_name, a.status
FROM ref_lists r LEFT JOIN accounts a ON r.code = a.cust_acct_id
WHERE r.list_name = 'partner_confirm' AND r.code IS NOT NULL
