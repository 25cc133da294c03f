-- Days since each store's latest valid POS line within 2026-03-02..2026-03-31; retail stores are watched.
WITH last AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, max(CAST(strptime(day, '%Y%m%d') AS DATE)) AS last_day
    FROM pos_lines
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260302' AND '20260331'
    GROUP BY 1, 2
),
w AS (SELECT DISTINCT trim(company, ' ') AS company, trim(store, ' ') AS store FROM store_master WHERE is_retail)
SELECT coalesce(l.company, w.company) AS company, coalesce(l.store, w.store) AS store, l.last_day,
       CAST(DATE '2026-03-31' - l.last_day AS INTEGER) AS days_silent,
       w.company IS NOT NULL AND (l.last_day IS NULL OR DATE '2026-03-31' - l.last_day >= 2) AS warn
FROM last l FULL JOIN w ON w.company = l.company AND w.store = l.store
