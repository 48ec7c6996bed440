-- Reference result of profit by the chain and group that the account had at the time.
SELECT v.cust_acct_id IS NOT NULL AS account_known, v.cust_chn_id, v.national_grp_cd, p.fiscal_yr_period, count(*) AS line_count,
       CAST(coalesce(sum(p.gross_profit), 0) AS DECIMAL(38, 2)) AS gross_profit, CAST(coalesce(sum(p.net_sls), 0) AS DECIMAL(38, 2)) AS net_sls
FROM profit_lines p
LEFT JOIN {account_history_scd2} v ON v.cust_acct_id = p.cust_acct_id AND CAST(p.eff_dt AS DATE) >= v.effective_date AND CAST(p.eff_dt AS DATE) < v.expiration_date
GROUP BY ALL
