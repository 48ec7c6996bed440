-- Reference result of the multi chain pairs table: distinct (entity, chain) pairs of live PHS
-- accounts in national group 0240, each with the number of chains its entity spans.
WITH p AS (
  SELECT DISTINCT phs_340b_id, cust_chn_id FROM accounts
  WHERE phs_340b_id IS NOT NULL AND cust_chn_id <> '989' AND acct_classification IN ('004', '005')
    AND upper(status) = 'ACTIVE' AND national_grp_cd = '0240'
)
SELECT phs_340b_id, cust_chn_id, count(*) OVER (PARTITION BY phs_340b_id) AS chain_count FROM p
