-- Reference result of the channel mismatch report.
SELECT cust_acct_id, cust_acct_name, acct_chn_id, chnl_typ, acct_classification, national_grp_cd
FROM accounts
WHERE active_cust_ind = 'A' AND acct_chn_id <> '000'
  AND ((acct_classification = '001' AND chnl_typ = '20') OR (acct_classification IN ('003', '004', '005') AND chnl_typ = '30'))
