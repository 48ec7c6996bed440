-- Reference result of the expansion mismatch report.
WITH held AS (
  SELECT h.cust_acct_id, h.cntrct_lead_id, l.lead_name, l.lead_type, h.prty_cont, h.markup_cont, h.cont_prefd
  FROM holdings h
  JOIN accounts a ON h.cust_acct_id = a.cust_acct_id
  JOIN leads l ON h.cntrct_lead_id = l.lead_unformatted
  WHERE a.active_cust_ind = 'A' AND a.cust_chn_id <> '989'
    AND (a.chnl_typ = '20' OR (a.chnl_typ = '50' AND right(a.cust_acct_name, 3) = 'PHS'))
    AND NOT EXISTS (SELECT 1 FROM accounts b WHERE b.cust_acct_id = h.cust_acct_id
                    AND b.acct_classification IS NOT NULL AND b.acct_classification NOT IN ('003', '004', '005'))
)
SELECT a.cust_acct_id, a.cust_acct_name, l.lead, l.lead_name, a.phs_340b_id, l.expansion AS expansion_lead,
       CASE WHEN a.entity_type IN ('RRC', 'SCH', 'CAN', 'CAH') THEN 'Y' ELSE 'N' END AS expansion_account
FROM held h JOIN accounts a ON h.cust_acct_id = a.cust_acct_id JOIN leads l ON h.cntrct_lead_id = l.lead
WHERE (l.expansion = 'N' AND (CASE WHEN a.entity_type IN ('RRC', 'SCH', 'CAN', 'CAH') THEN 'Y' ELSE 'N' END) = 'Y'
       AND a.acct_classification IN ('004', '005') AND upper(l.apexus) = 'NO' AND upper(a.status) = 'ACTIVE')
   OR (l.expansion = 'Y' AND (CASE WHEN a.entity_type IN ('RRC', 'SCH', 'CAN', 'CAH') THEN 'Y' ELSE 'N' END) = 'N')
