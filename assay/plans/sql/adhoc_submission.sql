-- Reference result of the adhoc submission report.
WITH held AS (
  SELECT h.cust_acct_id, h.cntrct_lead_id, l.lead_name, l.lead_type, h.prty_cont, h.markup_cont, h.cont_prefd
  FROM holdings h
  JOIN accounts a ON h.cust_acct_id = a.cust_acct_id
  JOIN leads l ON h.cntrct_lead_id = l.lead_unformatted
  WHERE a.active_cust_ind = 'A' AND a.cust_chn_id <> '989'
    AND (a.chnl_typ = '20' OR (a.chnl_typ = '50' AND right(a.cust_acct_name, 3) = 'PHS'))
    AND NOT EXISTS (SELECT 1 FROM accounts b WHERE b.cust_acct_id = h.cust_acct_id
                    AND b.acct_classification IS NOT NULL AND b.acct_classification NOT IN ('003', '004', '005'))
), ew AS (
  SELECT DISTINCT lead, lead_name, pvp_flag, expansion FROM leads WHERE wac = 'Yes' AND lead <> '293388'
),
wacc AS (
  SELECT cust_acct_id, entity_type, replace(upper(pvp_participation_flag), 'TRUE', 'Y') AS flag FROM accounts
  WHERE (pvp_participation_flag = 'Y' OR upper(pvp_participation_flag) = 'TRUE')
    AND entity_type IN ('CAN', 'DSH', 'PED') AND cust_chn_id <> '989' AND acct_classification = '003'
    AND upper(status) = 'ACTIVE' AND contains(cust_acct_name, 'A34')
),
wpairs AS (
  SELECT wacc.cust_acct_id, ea.lead, ea.lead_name, wacc.entity_type
  FROM wacc CROSS JOIN ew ea JOIN ew eb ON eb.lead = ea.lead AND eb.pvp_flag = wacc.flag
), mw AS (
  SELECT DISTINCT p.cust_acct_id, a.cust_acct_name, a.sales_curmth, a.hrsa_start_date, a.hrsa_term_date,
         a.pvp_participation_flag AS pvp_flag, p.lead, p.lead_name, a.phs_340b_id,
         CAST(NULL AS VARCHAR) AS expansion_entity, p.entity_type, a.status, a.cust_chn_id
  FROM wpairs p JOIN accounts a ON p.cust_acct_id = a.cust_acct_id
  WHERE upper(a.status) = 'ACTIVE' AND a.cust_chn_id <> '989'
    AND NOT EXISTS (SELECT 1 FROM held h WHERE h.cust_acct_id = p.cust_acct_id AND h.cntrct_lead_id = p.lead)
), ws AS (
  SELECT DISTINCT '' AS ppm, 'A' AS "add", m.cust_acct_id, a.cust_acct_name, l.lead, l.lead_name, '1' AS priority,
         'Z' AS preference, '' AS mark_up, '' AS change_by, '' AS change_on, 'N' AS block_id, 'N' AS contract_block,
         m.sales_curmth, m.hrsa_term_date
  FROM mw m JOIN leads l ON m.lead = l.lead JOIN accounts a ON m.cust_acct_id = a.cust_acct_id
)
SELECT DISTINCT * FROM ws WHERE cust_acct_id IN (SELECT code FROM ref_lists WHERE list_name = 'requested')
