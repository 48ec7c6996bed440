-- Reference result of the override leads report.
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
)
SELECT DISTINCT h.cust_acct_id, a.cust_acct_name, h.cntrct_lead_id, n.cntrct_lead_name, a.status, a.cust_chn_id
FROM ref_lists r JOIN held h ON r.code = h.cntrct_lead_id JOIN accounts a ON h.cust_acct_id = a.cust_acct_id
LEFT JOIN hll n ON n.cntrct_lead_id = h.cntrct_lead_id
WHERE r.list_name = 'override_lead' AND upper(a.status) = 'ACTIVE' AND a.cust_chn_id IN ('147', '586', '889')
