-- Rows of 2026-01-28 (yesterday of 2026-01-29) per company; the range 2026-01-24..2026-01-28 covers it.
SELECT company, count(*) FILTER (WHERE day = DATE '2026-01-28') AS rows,
       count(*) FILTER (WHERE day = DATE '2026-01-28') = 0 AS warn
FROM rotation_facts GROUP BY company
