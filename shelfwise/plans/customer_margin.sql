-- Margin lines of 2026-02-22..2026-03-08 summed per company, customer and branch.
WITH lines AS (
WITH variants AS (
    SELECT DISTINCT trim(item, ' ') AS item, trim(variant, ' ') AS variant, trim(category, ' ') AS category,
           trim(line1, ' ') AS line1, last_cost FROM item_master
),
mapped AS (
    SELECT f.* FROM variants f
    WHERE EXISTS (SELECT 1 FROM product_lines l
                  WHERE trim(l.code, ' ') = f.line1 AND trim(l.category, ' ') = f.category)
),
comp AS (SELECT trim(item, ' ') AS item, min(last_cost) AS c FROM item_master GROUP BY 1),
kit AS (
    SELECT trim(k.parent, ' ') AS item,
           sum(coalesce(c.c, 0) * coalesce(k.qty, 0) * coalesce(k.factor, 1)) AS kit_cost
    FROM kit_parts k LEFT JOIN comp c ON c.item = trim(k.component, ' ')
    GROUP BY 1
)
SELECT p.line_id, trim(p.company, ' ') AS company, CAST(strptime(p.day, '%Y%m%d') AS DATE) AS day,
       trim(p.store, ' ') AS store, m.item, m.category, m.line1, nullif(trim(p.customer, ' '), '') AS customer, nullif(trim(p.branch, ' '), '') AS branch, trim(p.doc_no, ' ') AS doc_no, p.qty,
       CAST(CASE WHEN m.line1 IN ('11', '17', '23') THEN p.gross + coalesce(p.excise, 0) ELSE p.gross END
            AS DECIMAL(18,4)) AS revenue,
       CAST(p.gross + coalesce(p.excise, 0) AS DECIMAL(18,4)) AS line_total,
       -- exact half-away-from-zero rounding of total / qty to cents, in integer arithmetic
       CAST(CASE WHEN p.qty <> 0 THEN
            sign(p.gross + coalesce(p.excise, 0)) * sign(p.qty)
            * ((abs(CAST((p.gross + coalesce(p.excise, 0)) * 10000 AS HUGEINT)) * 200 + abs(CAST(p.qty * 10000 AS HUGEINT)))
               // (2 * abs(CAST(p.qty * 10000 AS HUGEINT)))) / 100.0 END AS DECIMAL(18,2)) AS unit_price,
       CAST(CASE WHEN p.cost > 0 THEN p.cost
                 ELSE round(p.qty * coalesce(k.kit_cost, m.last_cost, 0), 2) END AS DECIMAL(18,4)) AS cost
FROM pos_lines p
JOIN mapped m ON m.item = trim(p.item, ' ') AND m.variant = trim(p.variant, ' ')
LEFT JOIN kit k ON k.item = m.item
WHERE regexp_matches(p.day, '^[12][0-9]{7}$') AND try_strptime(p.day, '%Y%m%d') IS NOT NULL
  AND p.day BETWEEN '20260222' AND '20260308'
  AND p.doc_type IS NOT NULL AND trim(p.doc_type, ' ') NOT LIKE 'Z%'
)
SELECT company, customer, branch,
       (SELECT min(nullif(regexp_replace(c.name, '^\s+|\s+$', '', 'g'), '')) FROM customers c
         WHERE trim(c.code, ' ') = lines.customer AND trim(c.branch, ' ') = lines.branch) AS name,
       count(DISTINCT doc_no) AS documents, sum(revenue) AS revenue, sum(cost) AS cost, sum(revenue) - sum(cost) AS margin,
       CASE WHEN sum(revenue) <> 0 THEN 100 * CAST(sum(revenue) - sum(cost) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS margin_pct
FROM lines GROUP BY company, customer, branch
