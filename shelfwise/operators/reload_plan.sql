-- Rotation company-days to load: rolling 2026-01-24..2026-01-28 plus days of 2025-12-01..2026-01-28
-- whose latest attempt is not done.
WITH led AS (SELECT * FROM load_ledger WHERE pipeline = 'rotation'),
co AS (SELECT DISTINCT company FROM led),
latest AS (
    SELECT company, day, status FROM (
        SELECT *, row_number() OVER (PARTITION BY company, day ORDER BY started_at DESC, run_id DESC) AS rn FROM led)
    WHERE rn = 1
),
chk AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-01', DATE '2026-01-29', INTERVAL 1 DAY) t(d)),
missing AS (
    SELECT co.company, chk.day FROM co CROSS JOIN chk
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.company = co.company AND l.day = chk.day AND l.status = 'done')
),
rolling AS (
    SELECT co.company, CAST(d AS DATE) AS day FROM co
    CROSS JOIN range(DATE '2026-01-24', DATE '2026-01-29', INTERVAL 1 DAY) t(d)
)
SELECT coalesce(r.company, m.company) AS company, coalesce(r.day, m.day) AS day,
       CASE WHEN r.day IS NOT NULL AND m.day IS NOT NULL THEN 'rolling+missing'
            WHEN r.day IS NOT NULL THEN 'rolling' ELSE 'missing' END AS reason
FROM rolling r FULL JOIN missing m ON m.company = r.company AND m.day = r.day
