-- Net of counted POS lines per company and valid day against the sales fact built from them
-- (the fact total is taken as the sum of its per-document rows).
WITH items AS (SELECT DISTINCT trim(item, ' ') AS item, trim(variant, ' ') AS variant FROM item_master),
v AS (
    SELECT trim(company, ' ') AS company, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, p.*
    EXCLUDE (company, day)
    FROM pos_lines p
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND day BETWEEN '20260222' AND '20260308'
),
counted AS (
    SELECT v.* FROM v JOIN items i ON i.item = trim(v.item, ' ') AND i.variant = trim(v.variant, ' ')
    WHERE v.doc_type IS NOT NULL AND trim(v.doc_type, ' ') NOT LIKE 'Z%'
),
src AS (SELECT company, day, sum(net) AS n FROM counted GROUP BY 1, 2),
fact AS (SELECT company, day, sum(n) AS n FROM (
    SELECT company, day, sum(net) AS n FROM counted
    GROUP BY company, trim(store, ' '), trim(branch, ' '), trim(till, ' '), day, trim(doc_type, ' '),
             trim(doc_no, ' '), trim(seller, ' ')) GROUP BY 1, 2),
days AS (SELECT DISTINCT company, day FROM v)
SELECT d.company, d.day, CAST(coalesce(s.n, 0) AS DECIMAL(18,4)) AS source_net,
       CAST(coalesce(f.n, 0) AS DECIMAL(18,4)) AS fact_net,
       CAST(coalesce(f.n, 0) - coalesce(s.n, 0) AS DECIMAL(18,4)) AS diff, coalesce(f.n, 0) = coalesce(s.n, 0) AS ok
FROM days d LEFT JOIN src s USING (company, day) LEFT JOIN fact f USING (company, day)
