-- Reference result of the expected phs pairs report.
WITH ep AS (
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
)
SELECT * FROM ppairs
