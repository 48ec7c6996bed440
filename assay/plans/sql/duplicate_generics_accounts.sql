-- Reference result of the duplicate generics accounts report.
WITH g AS (SELECT code FROM ref_lists WHERE list_name = 'generics'),
d AS (SELECT code FROM g WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)
SELECT DISTINCT a.cust_acct_id, a.acct_classification, a.hrsa_term_date, a.pvp_participation_flag, a.status, a.pvp_coding,
       CASE WHEN a.cust_acct_id IN (SELECT code FROM d) THEN 'Yes' ELSE '' END AS duplicate
FROM g JOIN accounts a ON g.code = a.cust_acct_id
