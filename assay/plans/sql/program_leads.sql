-- Reference result of the program leads report.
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
), pl AS (
  SELECT DISTINCT h.cust_acct_id, a.cust_acct_name, a.sales_curmth, a.acct_classification AS acct_class,
         a.national_grp_cd AS natl_grp, a.cust_chn_id AS chain, a.pvp_participation_flag AS pvp_flag,
         h.cntrct_lead_id AS lead, n.cntrct_lead_name, h.prty_cont, n.cntrct_lead_type
  FROM held h JOIN accounts a ON h.cust_acct_id = a.cust_acct_id JOIN hll n ON h.cntrct_lead_id = n.cntrct_lead_id
  WHERE upper(a.status) = 'ACTIVE'
    AND ((a.acct_classification IN ('004', '005') AND a.cust_chn_id <> '989'
          AND n.cntrct_lead_type IN ('ONE', 'NET', 'MCK', 'MUL'))
         OR (h.cntrct_lead_id IN ('610747', '631047') AND n.cntrct_lead_type = 'IND'))
)
SELECT * FROM pl
