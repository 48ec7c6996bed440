-- Reference result of the differences between the gold account table and the account master.
WITH long AS (
  SELECT g.cust_acct_id AS g_id, a.cust_acct_id AS a_id, coalesce(g.cust_acct_id, a.cust_acct_id) AS cust_acct_id,
         unnest(['cust_acct_id', 'cust_acct_name', 'status', 'acct_classification', 'cust_chn_id', 'national_grp_cd', 'phs_340b_id']) AS column_name,
         unnest([g.cust_acct_id, g.cust_acct_name, g.status, g.acct_classification, g.cust_chn_id, g.national_grp_cd, g.phs_340b_id]) AS gold_value,
         unnest([a.cust_acct_id, a.cust_acct_name, a.status, a.acct_classification, a.cust_chn_id, a.national_grp_cd, a.phs_340b_id]) AS master_value
  FROM {silver_to_gold_upsert} g FULL JOIN accounts a ON g.cust_acct_id = a.cust_acct_id
)
SELECT cust_acct_id, column_name, gold_value, master_value FROM long
WHERE gold_value IS DISTINCT FROM master_value AND (column_name = 'cust_acct_id' OR (g_id IS NOT NULL AND a_id IS NOT NULL))
