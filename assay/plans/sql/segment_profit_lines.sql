-- Reference result of the segment profit lines report.
SELECT * FROM profit_lines
WHERE profit_center IN (SELECT CASE WHEN length(leaf_node) >= 10 THEN leaf_node ELSE lpad(leaf_node, 10, '0') END
                        FROM profit_hierarchy WHERE segment = 'PHARMA')
