-- Reference result of the delivery document exceptions report.
SELECT cust_acct_id, cust_acct_name, cust_chn_id, national_subgrp_cd, bus_typ_cd, delivery_doc,
       contract_pharmacy_retail
FROM accounts a
WHERE cust_acct_id <> '061971' AND cust_chn_id <> '989' AND upper(status) = 'ACTIVE'
  AND acct_classification IN ('004', '005')
  AND NOT EXISTS (SELECT 1 FROM ref_lists r WHERE r.list_name = 'retail_exception' AND r.code = a.contract_pharmacy_retail)
  AND ((bus_typ_cd = '44' AND delivery_doc <> 'C' AND upper(contract_pharmacy_retail) <> 'RITE AID')
    OR (bus_typ_cd NOT IN ('31', '44') AND delivery_doc IN ('C', 'D'))
    OR (bus_typ_cd = '44' AND delivery_doc <> 'D' AND upper(contract_pharmacy_retail) = 'RITE AID'))
