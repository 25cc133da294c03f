-- Store-days of 2026-01-01..2026-01-28 with valid POS lines and no stored rotation row.
SELECT DISTINCT trim(company, ' ') AS company, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, trim(store, ' ') AS store
FROM pos_lines p
WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
  AND day BETWEEN '20260101' AND '20260128'
  AND NOT EXISTS (SELECT 1 FROM rotation_facts f WHERE f.company = trim(p.company, ' ')
                  AND f.day = CAST(strptime(p.day, '%Y%m%d') AS DATE) AND trim(f.store, ' ') = trim(p.store, ' '))
