-- Reference result of the termed holders report.
WITH held AS (
  SELECT h.cust_acct_id, h.cntrct_lead_id, l.lead_name, l.lead_type, h.prty_cont, h.markup_cont, h.cont_prefd
  FROM holdings h
  JOIN accounts a ON h.cust_acct_id = a.cust_acct_id
  JOIN leads l ON h.cntrct_lead_id = l.lead_unformatted
  WHERE a.active_cust_ind = 'A' AND a.cust_chn_id <> '989'
    AND (a.chnl_typ = '20' OR (a.chnl_typ = '50' AND right(a.cust_acct_name, 3) = 'PHS'))
    AND NOT EXISTS (SELECT 1 FROM accounts b WHERE b.cust_acct_id = h.cust_acct_id
                    AND b.acct_classification IS NOT NULL AND b.acct_classification NOT IN ('003', '004', '005'))
), hll AS (
  SELECT DISTINCT cntrct_lead_id, lead_name AS cntrct_lead_name, lead_type AS cntrct_lead_type
  FROM held WHERE cntrct_lead_id IS NOT NULL
), pal AS (
  SELECT a.cust_acct_id, a.cust_acct_name, a.cust_chn_id, a.entity_type, r.detail AS expansion_entity, a.acct_classification
  FROM accounts a JOIN ref_lists r ON r.list_name = 'entity_expansion' AND a.entity_type = r.code
  WHERE upper(a.status) = 'ACTIVE' AND a.cust_chn_id <> '989' AND a.acct_classification IN ('003', '004', '005')
), holders AS (
  SELECT a.* FROM accounts a
  WHERE a.acct_classification IN ('004', '005') AND a.cust_chn_id NOT IN ('147', '889', '989')
    AND upper(a.status) = 'ACTIVE'
    AND a.cust_acct_id IN (SELECT cust_acct_id FROM pal)
    AND a.cust_acct_id IN (SELECT h.cust_acct_id FROM held h JOIN hll n ON h.cntrct_lead_id = n.cntrct_lead_id
                           JOIN leads l ON h.cntrct_lead_id = l.lead WHERE upper(l.apexus) = 'YES')
)
SELECT DISTINCT a.cust_acct_id, a.cust_acct_name, a.phs_340b_id, a.cust_chn_id, a.national_grp_cd AS natl_group,
       a.national_subgrp_cd AS sub_group, a.sales_curmth, a.hrsa_start_date, a.hrsa_term_date
FROM holders a WHERE a.hrsa_term_date < DATE '2024-12-31'
