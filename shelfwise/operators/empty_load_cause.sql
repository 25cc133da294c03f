-- Company-days of 2026-01-01..2026-01-28 missing from the stored rotation fact, with the source's count.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-01-29', INTERVAL 1 DAY) t(d)),
co AS (SELECT DISTINCT company FROM rotation_facts),
c AS (
    SELECT trim(company, ' ') AS company, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, count(*) AS n
    FROM pos_lines WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
    GROUP BY 1, 2
)
SELECT co.company, days.day, coalesce(c.n, 0) AS source_rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'source_empty' ELSE 'load_lost' END AS cause
FROM co CROSS JOIN days LEFT JOIN c ON c.company = co.company AND c.day = days.day
WHERE NOT EXISTS (SELECT 1 FROM rotation_facts f WHERE f.company = co.company AND f.day = days.day)
