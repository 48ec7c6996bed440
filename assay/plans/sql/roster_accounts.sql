-- Reference result of the roster accounts report.
WITH ra AS (
  SELECT cust_acct_id, cust_acct_name,
         CASE WHEN starts_with(phs_340b_id, '0000') THEN '' ELSE phs_340b_id END AS id_340b,
         cust_chn_id, national_grp_cd, bus_typ_cd, acct_classification, home_dc_id,
         coalesce(substr(promo_1, 1, 2), '') AS promo_1, coalesce(substr(promo_2, 1, 2), '') AS promo_2,
         coalesce(substr(promo_3, 1, 2), '') AS promo_3, coalesce(substr(promo_4, 1, 2), '') AS promo_4,
         coalesce(substr(promo_5, 1, 2), '') AS promo_5, coalesce(substr(promo_6, 1, 2), '') AS promo_6
  FROM accounts
)
SELECT * FROM ra
