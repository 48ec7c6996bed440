-- Reference result of the price lists report.
WITH pls AS (
  SELECT DISTINCT program, lead_no, org_id_seq, contract_name, material, ean_upc, material_description, valid_from, valid_to, bid_price, gpo_chbk_ref_no FROM price_rows
  WHERE (program IN ('CODE_KEY', 'PHS') AND lead_no IS NOT NULL) OR program = 'WAC'
)
SELECT * FROM pls
