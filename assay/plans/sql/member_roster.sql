-- Reference result of the member roster report.
WITH ra AS (
  SELECT cust_acct_id, cust_acct_name,
         CASE WHEN starts_with(phs_340b_id, '0000') THEN '' ELSE phs_340b_id END AS id_340b,
         cust_chn_id, national_grp_cd, bus_typ_cd, acct_classification, home_dc_id,
         coalesce(substr(promo_1, 1, 2), '') AS promo_1, coalesce(substr(promo_2, 1, 2), '') AS promo_2,
         coalesce(substr(promo_3, 1, 2), '') AS promo_3, coalesce(substr(promo_4, 1, 2), '') AS promo_4,
         coalesce(substr(promo_5, 1, 2), '') AS promo_5, coalesce(substr(promo_6, 1, 2), '') AS promo_6
  FROM accounts
), slots AS (
  SELECT cust_acct_id, 1 AS pos, promo_1 AS code FROM ra UNION ALL SELECT cust_acct_id, 2, promo_2 FROM ra
  UNION ALL SELECT cust_acct_id, 3, promo_3 FROM ra UNION ALL SELECT cust_acct_id, 4, promo_4 FROM ra
  UNION ALL SELECT cust_acct_id, 5, promo_5 FROM ra UNION ALL SELECT cust_acct_id, 6, promo_6 FROM ra
),
rec AS (
  SELECT cust_acct_id, code, row_number() OVER (PARTITION BY cust_acct_id ORDER BY pos) AS k FROM slots
  WHERE code IN (SELECT code FROM ref_lists WHERE list_name = 'vendor_code')
),
vc AS (
  SELECT cust_acct_id,
         coalesce(max(CASE WHEN k = 1 THEN code END), '') AS primary_vendor,
         coalesce(max(CASE WHEN k = 2 THEN code END), '') AS secondary_vendor,
         coalesce(max(CASE WHEN k = 3 THEN code END), '') AS other_vendors
  FROM rec GROUP BY cust_acct_id
),
s1 AS (
  SELECT cust_acct_id,
         CASE WHEN primary_vendor = 'M2' AND secondary_vendor <> '' THEN secondary_vendor ELSE primary_vendor END AS p,
         CASE WHEN primary_vendor = 'M2' AND secondary_vendor <> '' THEN primary_vendor ELSE secondary_vendor END AS s,
         other_vendors
  FROM vc
),
vp AS (
  SELECT cust_acct_id, CASE WHEN s = 'CA' THEN s ELSE p END AS third_party_vendor,
         CASE WHEN s = 'CA' THEN p ELSE s END AS secondary_vendor, other_vendors
  FROM s1
), ext AS (
  SELECT CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS customer
  FROM ref_lists WHERE list_name = 'extended' AND code IS NOT NULL AND code <> ''
), mr AS (
  SELECT DISTINCT r.cust_acct_id, r.cust_acct_name AS cust_name, e.entity_name AS pvp_member_name,
         CASE WHEN pt.detail = 'Contract' THEN 'Y' ELSE 'N' END AS contract_pharmacy, r.id_340b,
         CASE WHEN a.pvp_participation_flag = 'Y' THEN 'Y' ELSE 'N' END AS pvp_participation_flag,
         r.cust_chn_id AS cust_chain_id, r.national_grp_cd AS national_group_cd, r.bus_typ_cd AS business_type_cd,
         vp.third_party_vendor, vp.secondary_vendor, vp.other_vendors, r.acct_classification AS account_classification,
         CASE WHEN r.cust_acct_id IN (SELECT customer FROM ext) THEN 'YES' ELSE 'NO' END AS extended_to_mpb_yn
  FROM ra r JOIN accounts a ON r.cust_acct_id = a.cust_acct_id
  LEFT JOIN vp ON vp.cust_acct_id = r.cust_acct_id
  LEFT JOIN ref_lists pt ON pt.list_name = 'pharmacy_type' AND pt.code = r.cust_acct_id
  LEFT JOIN entity_registry e ON e.entity_id = trim(r.id_340b)
  WHERE r.acct_classification IN ('004', '005') AND r.cust_chn_id NOT IN ('000', '770') AND r.bus_typ_cd <> '31'
    AND NOT EXISTS (SELECT 1 FROM ref_lists n WHERE n.list_name = 'non_ordering' AND n.code = r.cust_acct_id)
    AND NOT (r.cust_chn_id = '585' AND r.national_grp_cd BETWEEN '0497' AND '0499')
)
SELECT * FROM mr
