-- Reference result of the segment leaves report.
SELECT coalesce(list_sort(list(DISTINCT CASE WHEN length(leaf_node) >= 10 THEN leaf_node ELSE lpad(leaf_node, 10, '0') END)),
                []::VARCHAR[]) AS leaves
FROM profit_hierarchy WHERE segment = 'PHARMA'
