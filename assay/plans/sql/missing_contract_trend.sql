-- Reference result of the monthly trend of held and missing contracts.
WITH pairs AS (
  SELECT DISTINCT 'WAC' AS program, cust_acct_id, lead FROM {expected_wac_pairs}
  UNION ALL SELECT DISTINCT 'PHS', cust_acct_id, lead FROM {expected_phs_pairs}
), first_held AS (
  SELECT h.cust_acct_id, h.cntrct_lead_id AS lead, min(h.loaded_at) AS loaded_at
  FROM holdings h JOIN (SELECT DISTINCT cust_acct_id, cntrct_lead_id FROM {held_contracts}) k
    ON h.cust_acct_id = k.cust_acct_id AND h.cntrct_lead_id = k.cntrct_lead_id
  GROUP BY ALL
), months AS (
  SELECT DISTINCT p.program, CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM holdings, (VALUES ('WAC'), ('PHS')) p(program)
)
SELECT m.program, m.month, count(p.lead) AS expected_pairs,
       count(*) FILTER (WHERE f.loaded_at < m.month + INTERVAL 1 MONTH) AS held_pairs,
       count(p.lead) - count(*) FILTER (WHERE f.loaded_at < m.month + INTERVAL 1 MONTH) AS missing_pairs
FROM months m LEFT JOIN pairs p ON p.program = m.program LEFT JOIN first_held f ON f.cust_acct_id = p.cust_acct_id AND f.lead = p.lead
GROUP BY ALL
