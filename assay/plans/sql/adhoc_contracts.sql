-- Reference result of the adhoc contracts report.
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
SELECT DISTINCT h.cust_acct_id, a.cust_acct_name, h.cntrct_lead_id, h.lead_name AS held_lead_name, h.lead_type,
       h.markup_cont, h.cont_prefd, l.lead_name AS lookup_lead_name
FROM ref_lists r JOIN held h ON r.code = h.cust_acct_id JOIN accounts a ON r.code = a.cust_acct_id
LEFT JOIN leads l ON h.cntrct_lead_id = l.lead
WHERE r.list_name = 'requested'
