-- Reference result of the apply programme coding report.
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
)
SELECT cust_acct_id, pvp_code, old_pvp_coding, new_pvp_coding FROM upd
