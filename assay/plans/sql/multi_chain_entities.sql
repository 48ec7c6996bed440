-- Reference result of the multi chain entities report.
WITH s1 AS (
  SELECT DISTINCT phs_340b_id, cust_chn_id FROM accounts
  WHERE phs_340b_id IS NOT NULL AND cust_chn_id <> '989' AND acct_classification IN ('004', '005')
    AND upper(status) = 'ACTIVE' AND national_grp_cd = '0240'
),
s2 AS (SELECT phs_340b_id FROM s1 GROUP BY phs_340b_id HAVING count(*) > 1)
SELECT a.phs_340b_id, a.cust_acct_id, a.cust_acct_name, a.national_grp_cd, a.cust_chn_id, a.bus_typ_cd, a.sales_curmth
FROM accounts a
WHERE a.cust_chn_id <> '989' AND upper(a.status) = 'ACTIVE' AND a.phs_340b_id IN (SELECT phs_340b_id FROM s2)
