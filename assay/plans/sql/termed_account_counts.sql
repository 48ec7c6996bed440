-- Reference result of the termed account counts report.
WITH tc AS (
  SELECT count(*) FILTER (WHERE term_dt >= DATE '2024-11-01' AND term_dt < DATE '2024-12-01') AS previous_month,
         count(*) FILTER (WHERE term_dt >= DATE '2024-12-01' AND term_dt < DATE '2025-01-01') AS current_month
  FROM accounts WHERE active_cust_ind = 'I' AND acct_classification IN ('004', '005') AND cust_chn_id <> '989'
)
SELECT * FROM tc
