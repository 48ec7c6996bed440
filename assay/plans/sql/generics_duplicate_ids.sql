-- Reference result of the generics duplicate ids table: non-null ids listed more than once.
SELECT code AS cust_acct_id FROM ref_lists
WHERE list_name = 'generics' AND code IS NOT NULL
GROUP BY code HAVING count(*) > 1
