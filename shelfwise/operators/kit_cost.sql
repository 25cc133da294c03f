-- Cost per kit from its components' lowest last cost, quantity and factor.
WITH c AS (SELECT trim(item, ' ') AS item, min(last_cost) AS cost FROM item_master GROUP BY 1)
SELECT trim(k.parent, ' ') AS parent,
       CAST(sum(coalesce(c.cost, 0) * coalesce(k.qty, 0) * coalesce(k.factor, 1)) AS DECIMAL(38,8)) AS cost
FROM kit_parts k LEFT JOIN c ON c.item = trim(k.component, ' ')
GROUP BY 1
