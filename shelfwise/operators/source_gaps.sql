-- POS line counts per company and calendar day of 2025-10-01..2026-03-31, including empty days.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
co AS (SELECT DISTINCT trim(company, ' ') AS company FROM pos_lines),
c AS (
    SELECT trim(company, ' ') AS company, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, count(*) AS n
    FROM pos_lines WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
    GROUP BY 1, 2
)
SELECT co.company, days.day, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) = 0 AS missing
FROM co CROSS JOIN days LEFT JOIN c ON c.company = co.company AND c.day = days.day
