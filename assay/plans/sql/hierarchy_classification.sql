-- Reference result of the hierarchy classification report.
WITH rules AS (
  SELECT rule_order, parent_node, category, sub_category,
         CASE WHEN lineage IS NULL THEN []::VARCHAR[]
              ELSE CAST(json(replace(lower(lineage), '''', '"')) AS VARCHAR[]) END AS rule_set
  FROM lineage_rules WHERE sub_category IS NOT NULL
),
toks AS (
  SELECT h.leaf_node, list_distinct(list_transform(
           list_filter([h.lvl_1, h.lvl_2, h.lvl_3, h.lvl_4, h.lvl_5, h.lvl_6], lambda v: v IS NOT NULL AND v <> '' AND NOT starts_with(v, 'MCK1')),
           lambda v: replace(replace(lower(regexp_replace(v, '^\s+|\s+$', '', 'g')), chr(13), ''), chr(10), ''))) AS tokens
  FROM profit_hierarchy h
),
win AS (
  SELECT h.leaf_node, arg_max({'category': r.category, 'sub_category': r.sub_category}, r.rule_order) AS w
  FROM profit_hierarchy h JOIN toks t ON h.leaf_node = t.leaf_node JOIN rules r ON r.parent_node = h.lvl_1
  WHERE list_has_all(t.tokens, r.rule_set)
  GROUP BY h.leaf_node
),
classified AS (
  SELECT h.leaf_node, h.lvl_1, h.lvl_2, h.lvl_3, h.lvl_4, h.lvl_5, h.lvl_6, h.segment,
         CASE WHEN win.leaf_node IS NULL THEN h.category ELSE win.w.category END AS category,
         CASE WHEN win.leaf_node IS NULL THEN h.sub_category ELSE win.w.sub_category END AS sub_category
  FROM profit_hierarchy h LEFT JOIN win ON h.leaf_node = win.leaf_node
)
SELECT * FROM classified
