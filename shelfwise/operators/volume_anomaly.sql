-- POS line counts per company and valid day (2025-12-01..2026-03-31) against the median of the same
-- weekday over the previous 56 days with rows (a self-join instead of a window).
WITH c AS (
    SELECT trim(company, ' ') AS company, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, count(*) AS n
    FROM pos_lines WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
    GROUP BY 1, 2
),
b AS (
    SELECT a.company, a.day, a.n, median(CAST(p.n AS DOUBLE)) AS baseline
    FROM c a LEFT JOIN c p ON p.company = a.company AND dayofweek(p.day) = dayofweek(a.day)
                          AND p.day >= a.day - 56 AND p.day < a.day
    GROUP BY 1, 2, 3
)
SELECT company, day, n AS rows, baseline, CASE WHEN baseline > 0 THEN n / baseline END AS ratio,
       coalesce(CASE WHEN baseline > 0 THEN n / baseline END < 0.6, false) AS warn
FROM b WHERE day BETWEEN DATE '2025-12-01' AND DATE '2026-03-31'
