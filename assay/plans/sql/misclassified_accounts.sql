-- Reference result of the misclassified accounts report.
SELECT DISTINCT cust_acct_id, cust_acct_name, phs_340b_id, cust_chn_id, acct_classification, national_grp_cd,
       status, pvp_coding
FROM accounts a
WHERE upper(status) = 'ACTIVE'
  AND NOT EXISTS (SELECT 1 FROM ref_lists r WHERE r.list_name = 'non_ordering' AND r.code = a.cust_acct_id)
  AND ((cust_chn_id IN ('147', '586', '889') AND acct_classification NOT IN ('004', '005') AND NOT contains(acct_name_a34, 'Y'))
    OR (cust_chn_id IN ('147', '586', '889') AND acct_classification <> '003' AND starts_with(acct_name_a34, 'Y'))
    OR (acct_classification NOT IN ('003', '004', '005') AND pvp_coding = 'Y'))
