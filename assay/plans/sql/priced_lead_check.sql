-- Reference result of the priced lead check report.
WITH pls AS (
  SELECT DISTINCT program, lead_no, org_id_seq, contract_name, material, ean_upc, material_description, valid_from, valid_to, bid_price, gpo_chbk_ref_no FROM price_rows
  WHERE (program IN ('CODE_KEY', 'PHS') AND lead_no IS NOT NULL) OR program = 'WAC'
)
SELECT DISTINCT p.program, p.lead_no, CASE WHEN p.program = 'PHS' THEN l.phs ELSE l.wac END AS programme_flag
FROM (SELECT DISTINCT program, lead_no FROM pls WHERE program IN ('PHS', 'WAC')) p
LEFT JOIN leads l ON p.lead_no = l.lead_unformatted
