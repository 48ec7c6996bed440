-- Reference result of the fact key reconciliation report.
WITH r AS (SELECT count(*) AS n FROM (SELECT DISTINCT copa_doc_num, copa_doc_item_num, fiscal_yr_period
                                   FROM profit_lines WHERE src_load_dt_raw IS NOT NULL)),
b AS (SELECT count(*) AS n FROM (SELECT DISTINCT copa_doc_num, copa_doc_item_num, fiscal_yr_period
                                 FROM profit_lines WHERE src_load_dt_bex IS NOT NULL))
SELECT r.n AS raw_keys, b.n AS bex_keys, CASE WHEN r.n = b.n THEN 'passed' ELSE 'failed' END AS status FROM r, b
