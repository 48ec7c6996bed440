-- Reference result of the pharmacy pays bill report.
SELECT a.cust_acct_id, a.cust_acct_name, a.cust_chn_id, a.national_subgrp_cd, a.bus_typ_cd, a.delivery_doc,
       a.contract_pharmacy_retail
FROM accounts a JOIN ref_lists r ON r.list_name = 'retail_exception' AND a.contract_pharmacy_retail = r.code
WHERE a.cust_chn_id <> '989' AND a.bus_typ_cd = '44' AND a.delivery_doc IN ('A', 'C', 'D')
  AND upper(a.status) = 'ACTIVE' AND a.acct_classification IN ('004', '005')
