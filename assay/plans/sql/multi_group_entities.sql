-- Reference result of the multi group entities report.
WITH q AS (
  SELECT *, CASE WHEN national_grp_cd = '0740' THEN '0240' ELSE national_grp_cd END AS grp FROM accounts
  WHERE phs_340b_id <> '' AND acct_classification IN ('003', '004', '005') AND upper(status) = 'ACTIVE'
    AND cust_chn_id NOT IN ('716', '989')
),
c AS (SELECT phs_340b_id FROM q GROUP BY phs_340b_id HAVING count(DISTINCT grp) > 1)
SELECT cust_acct_id, cust_acct_name, phs_340b_id, cust_chn_id, national_grp_cd, national_subgrp_cd
FROM q WHERE phs_340b_id IN (SELECT phs_340b_id FROM c)
