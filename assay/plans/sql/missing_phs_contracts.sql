-- Reference result of the missing phs contracts report.
WITH held AS (
  SELECT h.cust_acct_id, h.cntrct_lead_id, l.lead_name, l.lead_type, h.prty_cont, h.markup_cont, h.cont_prefd
  FROM holdings h
  JOIN accounts a ON h.cust_acct_id = a.cust_acct_id
  JOIN leads l ON h.cntrct_lead_id = l.lead_unformatted
  WHERE a.active_cust_ind = 'A' AND a.cust_chn_id <> '989'
    AND (a.chnl_typ = '20' OR (a.chnl_typ = '50' AND right(a.cust_acct_name, 3) = 'PHS'))
    AND NOT EXISTS (SELECT 1 FROM accounts b WHERE b.cust_acct_id = h.cust_acct_id
                    AND b.acct_classification IS NOT NULL AND b.acct_classification NOT IN ('003', '004', '005'))
), ep AS (
  SELECT DISTINCT lead, lead_name, pvp_flag, expansion FROM leads WHERE phs = 'Yes' AND lead <> '293388'
),
pacc AS (
  SELECT cust_acct_id, entity_type,
         CASE WHEN entity_type IN ('RRC', 'SCH', 'CAN', 'CAH') THEN 'Y' ELSE 'N' END AS exp,
         replace(upper(pvp_participation_flag), 'TRUE', 'Y') AS flag
  FROM accounts WHERE upper(status) = 'ACTIVE' AND cust_chn_id <> '989' AND acct_classification IN ('004', '005')
),
ppairs AS (
  SELECT pacc.cust_acct_id, ea.lead, ea.lead_name, pacc.exp AS expansion_entity, pacc.entity_type
  FROM pacc CROSS JOIN ep ea JOIN ep eb ON eb.lead = ea.lead AND (pacc.exp = eb.expansion OR pacc.flag = eb.pvp_flag)
), mp AS (
  SELECT p.cust_acct_id, a.cust_acct_name, a.sales_curmth, a.hrsa_start_date, a.hrsa_term_date,
         a.pvp_participation_flag AS pvp_flag, p.lead, p.lead_name, a.phs_340b_id, p.expansion_entity,
         p.entity_type, a.status
  FROM ppairs p JOIN accounts a ON p.cust_acct_id = a.cust_acct_id
  WHERE upper(a.status) = 'ACTIVE'
    AND NOT EXISTS (SELECT 1 FROM held h WHERE h.cust_acct_id = p.cust_acct_id AND h.cntrct_lead_id = p.lead)
)
SELECT * FROM mp
