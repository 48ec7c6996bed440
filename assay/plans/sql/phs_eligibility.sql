-- Reference result of the phs eligibility report.
SELECT cust_acct_id, cust_acct_name, phs_340b_id, cust_chn_id AS chain,
       pvp_participation_flag || pvp_coding AS combine, pvp_participation_flag AS pvp_flag, pvp_coding,
       hrsa_start_date AS hrsa_start, hrsa_term_date AS hrsa_term
FROM accounts
WHERE cust_chn_id <> '989' AND pvp_participation_flag || pvp_coding IN ('NY', 'YN')
  AND acct_classification IN ('004', '005') AND upper(status) = 'ACTIVE' AND bus_typ_cd <> '31'
