-- Reference result of the unknown entities report.
SELECT cust_acct_id, cust_acct_name, phs_340b_id, update_340bid
FROM accounts a
WHERE phs_340b_id IS NOT NULL AND update_340bid IS NOT NULL AND cust_chn_id <> '989' AND upper(status) = 'ACTIVE'
  AND NOT EXISTS (SELECT 1 FROM entity_registry e WHERE e.entity_id = a.phs_340b_id)
