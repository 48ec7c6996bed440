-- Reference result of the multi group pairs table: distinct (entity, national group) pairs of
-- active programme accounts outside chains 716 and 989 (group 0740 read as 0240), each with the
-- number of groups its entity spans.
WITH q AS (
  SELECT phs_340b_id, CASE WHEN national_grp_cd = '0740' THEN '0240' ELSE national_grp_cd END AS grp
  FROM accounts
  WHERE phs_340b_id <> '' AND acct_classification IN ('003', '004', '005') AND upper(status) = 'ACTIVE'
    AND cust_chn_id NOT IN ('716', '989')
),
p AS (SELECT DISTINCT phs_340b_id, grp AS national_grp_cd FROM q WHERE grp IS NOT NULL)
SELECT phs_340b_id, national_grp_cd, count(*) OVER (PARTITION BY phs_340b_id) AS group_count FROM p
