-- Margin per company, item and day against the item's previous day with lines (a correlated lookup).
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
),
ml AS (
SELECT p.line_id, trim(p.invoice_no, ' ') AS invoice_no, trim(p.company, ' ') AS company, CAST(strptime(p.day, '%Y%m%d') AS DATE) AS day,
           trim(p.store, ' ') AS store, m.item, m.category, m.line1, trim(p.customer, ' ') AS customer, p.qty,
           CAST(CASE WHEN m.line1 IN ('11', '17', '23') THEN p.gross + coalesce(p.excise, 0) ELSE p.gross END
                AS DECIMAL(18,4)) AS revenue,
           CAST(p.gross + coalesce(p.excise, 0) AS DECIMAL(18,4)) AS line_total,
           CAST(CASE WHEN p.qty <> 0 THEN round((p.gross + coalesce(p.excise, 0)) / p.qty, 2) END AS DECIMAL(18,2)) AS unit_price,
           CAST(CASE WHEN p.cost > 0 THEN p.cost
                     ELSE round(p.qty * coalesce(k.kit_cost, m.last_cost, 0), 2) END AS DECIMAL(18,4)) AS cost
    FROM pos_lines p
    JOIN mapped m ON m.item = trim(p.item, ' ') AND m.variant = trim(p.variant, ' ')
    LEFT JOIN kit k ON k.item = m.item
    WHERE regexp_matches(p.day, '^[12][0-9]{7}$') AND try_strptime(p.day, '%Y%m%d') IS NOT NULL
      AND p.day BETWEEN '20260222' AND '20260308'
      AND p.doc_type IS NOT NULL AND trim(p.doc_type, ' ') NOT LIKE 'Z%'
)
, d AS (
    SELECT company, item, day, CAST(sum(revenue) AS DECIMAL(18,4)) AS revenue, CAST(sum(cost) AS DECIMAL(18,4)) AS cost,
           CASE WHEN sum(revenue) <> 0 THEN 100.0 * CAST(sum(revenue) - sum(cost) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS margin_pct
    FROM ml GROUP BY 1, 2, 3
),
p AS (
    SELECT a.*, (SELECT max(b.day) FROM d b WHERE b.company = a.company AND b.item = a.item AND b.day < a.day) AS prev_day
    FROM d a
)
SELECT p.company, p.item, p.day, p.revenue, p.cost, p.margin_pct, p.prev_day, q.margin_pct AS prev_margin_pct,
       p.margin_pct - q.margin_pct AS change
FROM p LEFT JOIN d q ON q.company = p.company AND q.item = p.item AND q.day = p.prev_day
