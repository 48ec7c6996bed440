-- Reference result of the wac eligibility report.
SELECT DISTINCT cust_acct_id, cust_acct_name, mnc, entity_type, phs_340b_id, cust_chn_id, national_subgrp_cd,
       pvp_participation_flag AS pvp_flag,
       CASE WHEN acct_name_a34 || acct_name_phs = 'NY' THEN 'PHS' ELSE 'WAC' END AS acct_type,
       hrsa_start_date, hrsa_term_date, status, national_grp_cd
FROM accounts a
WHERE cust_chn_id <> '989' AND upper(status) = 'ACTIVE' AND acct_classification = '003'
  AND NOT EXISTS (SELECT 1 FROM ref_lists r WHERE r.list_name = 'non_ordering' AND r.code = a.cust_acct_id)
