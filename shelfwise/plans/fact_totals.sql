-- Rows, revenue, cost, margin and margin percent (0 on zero revenue) per company of the stored fact.
SELECT company, count(*) AS rows, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(18,4)) AS cost,
       CAST(coalesce(sum(revenue), 0) - coalesce(sum(cost), 0) AS DECIMAL(18,4)) AS margin,
       CASE WHEN coalesce(sum(revenue), 0) <> 0
            THEN 100.0 * CAST(sum(revenue) - sum(cost) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) ELSE 0 END AS margin_pct
FROM rotation_facts GROUP BY company
