-- One row per item: each attribute the minimum over its variants, with line names.
WITH i AS (
    SELECT trim(item, ' ') AS item, min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name,
           min(trim(category, ' ')) AS category, min(trim(criterion, ' ')) AS criterion,
           min(trim(line1, ' ')) AS line1, min(trim(line2, ' ')) AS line2,
           min(avg_cost) AS avg_cost, min(last_cost) AS last_cost
    FROM item_master GROUP BY 1
),
l AS (
    SELECT trim(code, ' ') AS code, trim(category, ' ') AS category, level,
           min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
    FROM product_lines GROUP BY 1, 2, 3
)
SELECT i.item, i.name, i.category, i.criterion, i.line1, l1.name AS line1_name, i.line2, l2.name AS line2_name,
       i.avg_cost, i.last_cost
FROM i
LEFT JOIN l l1 ON l1.level = 1 AND l1.code = i.line1 AND l1.category = i.category
LEFT JOIN l l2 ON l2.level = 2 AND l2.code = i.line2 AND l2.category = i.category
