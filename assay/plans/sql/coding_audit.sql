-- Reference result of the coding audit report.
WITH lk AS (
  SELECT code AS chain, sub_code AS sub_group,
         CASE WHEN detail IS NULL OR detail = '' THEN code || sub_code ELSE detail END AS coding,
         CASE WHEN detail IS NULL OR detail = '' THEN 'Y' ELSE flag END AS enabled
  FROM ref_lists WHERE list_name = 'pvp_coding'
),
upd AS (
  SELECT a.cust_acct_id, a.pvp_code, a.pvp_coding AS old_pvp_coding, 'Y' AS new_pvp_coding FROM accounts a
  WHERE a.pvp_coding <> 'Y' AND a.national_grp_cd <> '0100'
    AND EXISTS (SELECT 1 FROM lk WHERE lk.enabled = 'Y' AND lk.coding = a.pvp_code)
),
m AS (
  SELECT a.*, CASE WHEN a.cust_acct_id IN (SELECT cust_acct_id FROM upd) THEN 'Y' ELSE a.pvp_coding END AS coding2,
         CASE WHEN a.pvp_participation_flag = 'Y' THEN 'Y' ELSE 'N' END AS flag
  FROM accounts a
)
SELECT cust_acct_id, cust_acct_name, phs_340b_id, flag AS pvp_flag, pvp_code, coding2 AS pvp_coding, cust_chn_id,
       national_subgrp_cd, hrsa_start_date AS hrsa_start, hrsa_term_date
FROM m
WHERE phs_340b_id IS NOT NULL AND flag <> coding2 AND cust_chn_id <> '989' AND acct_classification IN ('004', '005')
  AND upper(status) = 'ACTIVE'
