-- Reference result of the expected wac pairs report.
WITH ew AS (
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
)
SELECT * FROM wpairs
