-- Reference result of the extended accounts report.
WITH ext AS (
  SELECT CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS customer
  FROM ref_lists WHERE list_name = 'extended' AND code IS NOT NULL AND code <> ''
)
SELECT * FROM ext
