-- Reference result of the profit statement.  White space at the ends is stripped as far as the levels have it.
WITH paths AS (
  SELECT leaf_node, list_transform(
           list_filter([lvl_1, lvl_2, lvl_3, lvl_4, lvl_5, lvl_6], lambda v: v IS NOT NULL AND regexp_replace(v, '[\s\x{a0}]', '', 'g') <> '' AND NOT starts_with(v, 'MCK1')),
           lambda v: regexp_replace(lower(regexp_replace(v, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')), '[\r\n]', '', 'g')) AS path
  FROM profit_hierarchy
), placed AS (
  SELECT p.fiscal_yr, p.accntng_prd, coalesce(p.gross_profit, 0) AS gross_profit, coalesce(p.net_sls, 0) AS net_sls, coalesce(h.path, []) AS path
  FROM profit_lines p LEFT JOIN paths h ON p.profit_center = h.leaf_node
), periods AS (
  SELECT list_slice(path, 1, n) AS node, fiscal_yr, accntng_prd, sum(gross_profit) AS gross_profit, sum(net_sls) AS net_sls
  FROM placed JOIN generate_series(0, 6) s(n) ON n <= len(path) GROUP BY ALL
)
SELECT node, fiscal_yr, accntng_prd, CAST(gross_profit AS DECIMAL(38, 2)) AS gross_profit, CAST(net_sls AS DECIMAL(38, 2)) AS net_sls,
       CAST((SELECT sum(q.gross_profit) FROM periods q WHERE q.node = p.node AND q.fiscal_yr = p.fiscal_yr AND q.accntng_prd <= p.accntng_prd) AS DECIMAL(38, 2)) AS gross_profit_ytd,
       CAST((SELECT sum(q.gross_profit) FROM periods q WHERE q.node = p.node AND q.fiscal_yr = p.fiscal_yr - 1 AND q.accntng_prd <= p.accntng_prd) AS DECIMAL(38, 2)) AS gross_profit_prior_ytd
FROM periods p
