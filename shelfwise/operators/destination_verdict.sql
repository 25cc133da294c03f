-- Whether each company's 2026-01-28 landed with non-zero measures and enough rows.
WITH d AS (SELECT company, day, count(*) AS n, bool_or(coalesce(qty_sold, 0) <> 0 OR coalesce(revenue, 0) <> 0) AS nz
           FROM rotation_facts GROUP BY 1, 2),
c AS (SELECT company,
             coalesce(max(n) FILTER (WHERE day = DATE '2026-01-28'), 0) AS rows,
             coalesce(bool_or(nz) FILTER (WHERE day = DATE '2026-01-28'), false) AS nonzero,
             min(n) FILTER (WHERE day < DATE '2026-01-28') / 2.0 AS floor
      FROM d GROUP BY 1)
SELECT company, rows, nonzero, CAST(floor AS DOUBLE) AS floor,
       CASE WHEN rows = 0 OR NOT nonzero THEN 'CRITICAL' WHEN floor IS NOT NULL AND rows < floor THEN 'WARNING'
            ELSE 'INFO' END AS verdict
FROM c
