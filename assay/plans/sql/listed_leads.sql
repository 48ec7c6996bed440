-- Reference result of the listed leads report.
SELECT a.cust_acct_id, a.cust_acct_name, a.phs_340b_id, a.acct_classification AS acct_class,
       a.national_grp_cd AS natl_grp_cd, a.acct_chn_id, l.lead_tp_id AS lead_id, l.lead_name, l.lead_type, l.lst_updt_dt
FROM holdings h JOIN accounts a ON h.cust_acct_id = a.cust_acct_id JOIN leads l ON h.cntrct_lead_id = l.lead_unformatted
WHERE a.acct_classification IN ('003', '004', '005') AND a.acct_chn_id NOT IN ('000', '989') AND a.active_cust_ind = 'A'
  AND a.phs_340b_id IS NOT NULL AND NOT starts_with(a.phs_340b_id, '000')
  AND (a.national_grp_cd <> '0230' OR (a.national_grp_cd = '0230' AND l.lead_tp_id NOT IN ('40341', '40449')))
  AND l.lead_tp_id IN (SELECT CAST(i AS VARCHAR) FROM range(1, 601) t(i))
  AND l.lead_tp_id NOT IN ('7', '77', '125', '293', '452', '526')
