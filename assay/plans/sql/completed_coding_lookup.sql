-- Reference result of the completed coding lookup: blank programme codes become chain followed
-- by sub-group (null when either is null) and are enabled; other entries are unchanged.
SELECT entry_id, code AS chain, sub_code AS sub_group,
       CASE WHEN detail IS NULL OR detail = '' THEN code || sub_code ELSE detail END AS coding,
       CASE WHEN detail IS NULL OR detail = '' THEN 'Y' ELSE flag END AS enabled
FROM ref_lists WHERE list_name = 'pvp_coding'
