-- Reference result of the program account list report.
WITH pal AS (
  SELECT a.cust_acct_id, a.cust_acct_name, a.cust_chn_id, a.entity_type, r.detail AS expansion_entity, a.acct_classification
  FROM accounts a JOIN ref_lists r ON r.list_name = 'entity_expansion' AND a.entity_type = r.code
  WHERE upper(a.status) = 'ACTIVE' AND a.cust_chn_id <> '989' AND a.acct_classification IN ('003', '004', '005')
)
SELECT * FROM pal
