-- Reference result of the c34 leads report.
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
SELECT a.cust_acct_id, a.cust_acct_name, h.cntrct_lead_id, a.mnc
FROM accounts a JOIN held h ON a.cust_acct_id = h.cust_acct_id JOIN leads l ON h.cntrct_lead_id = l.lead
WHERE a.mnc = 'C34' AND a.cust_chn_id <> '989' AND upper(a.status) = 'ACTIVE'
