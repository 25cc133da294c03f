-- Freshness of the stored rotation fact for the range 2026-01-20..2026-01-31.
SELECT count(*) FILTER (WHERE day BETWEEN DATE '2026-01-20' AND DATE '2026-01-31') AS rows_in_range,
       max(day) AS latest_day, count(*) AS total_rows,
       max(day) IS NULL OR max(day) < DATE '2026-01-31' AS stale
FROM rotation_facts
