-- Reference result of the main lead assignment report.
WITH held AS (
  SELECT h.cust_acct_id, h.cntrct_lead_id, l.lead_name, l.lead_type, h.prty_cont, h.markup_cont, h.cont_prefd
  FROM holdings h
  JOIN accounts a ON h.cust_acct_id = a.cust_acct_id
  JOIN leads l ON h.cntrct_lead_id = l.lead_unformatted
  WHERE a.active_cust_ind = 'A' AND a.cust_chn_id <> '989'
    AND (a.chnl_typ = '20' OR (a.chnl_typ = '50' AND right(a.cust_acct_name, 3) = 'PHS'))
    AND NOT EXISTS (SELECT 1 FROM accounts b WHERE b.cust_acct_id = h.cust_acct_id
                    AND b.acct_classification IS NOT NULL AND b.acct_classification NOT IN ('003', '004', '005'))
), pal AS (
  SELECT a.cust_acct_id, a.cust_acct_name, a.cust_chn_id, a.entity_type, r.detail AS expansion_entity, a.acct_classification
  FROM accounts a JOIN ref_lists r ON r.list_name = 'entity_expansion' AND a.entity_type = r.code
  WHERE upper(a.status) = 'ACTIVE' AND a.cust_chn_id <> '989' AND a.acct_classification IN ('003', '004', '005')
)
SELECT cust_acct_id, min(cntrct_lead_id) AS main_lead
FROM (SELECT DISTINCT cust_acct_id, cntrct_lead_id FROM held WHERE cntrct_lead_id IN ('178018', '181126'))
WHERE cust_acct_id IN (SELECT cust_acct_id FROM pal)
GROUP BY cust_acct_id
