-- Reference result of the business type exceptions report.
SELECT cust_acct_id, cust_acct_name, acct_classification, phs_340b_id, delivery_doc, bus_typ_cd,
       pvp_participation_flag AS pvp_flag, cust_chn_id, national_subgrp_cd, sales_curmth
FROM (SELECT *, CASE WHEN contains(cust_acct_name, '/') THEN 'Y' ELSE 'N' END AS slash FROM accounts)
WHERE upper(status) = 'ACTIVE' AND cust_chn_id <> '989' AND acct_classification IN ('003', '004', '005')
  AND ((slash = 'Y' AND bus_typ_cd NOT IN ('31', '44')) OR (slash = 'N' AND bus_typ_cd = '44'))
