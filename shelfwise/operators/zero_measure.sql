-- Days of 2025-10-01..2026-01-28 in the stored rotation fact with their revenue total.
SELECT day, count(*) AS rows, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS total,
       count(*) > 0 AND coalesce(sum(revenue), 0) = 0 AS zero
FROM rotation_facts WHERE day BETWEEN DATE '2025-10-01' AND DATE '2026-01-28' GROUP BY day
