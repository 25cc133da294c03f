-- Invoiced against returned or credited units and value per company and item, 2025-10-01..2026-03-31.
WITH classes AS (
WITH f AS (SELECT code, description,
                  trim(regexp_replace(upper(strip_accents(coalesce(description, ''))), '\s+', ' ', 'g')) AS d
           FROM doc_types)
SELECT code, description,
       CASE WHEN d LIKE '%NOTA CREDITO%' OR d LIKE '%NOTA DE CREDITO%' THEN 'credit_note'
            WHEN d LIKE '%NOTA DEBITO%' OR d LIKE '%NOTA DE DEBITO%' THEN 'debit_note'
            WHEN d LIKE '%DEVOLUCION%' THEN 'return'
            WHEN d LIKE '%FACTURA%' THEN 'invoice' ELSE 'other' END AS doc_class
FROM f
),
counted AS (
    SELECT trim(p.company, ' ') AS company, trim(p.item, ' ') AS item, p.qty, p.gross, c.doc_class = 'invoice' AS sold
    FROM pos_lines p JOIN classes c ON trim(c.code, ' ') = trim(p.doc_type, ' ')
    WHERE regexp_matches(p.day, '^[12][0-9]{7}$') AND try_strptime(p.day, '%Y%m%d') IS NOT NULL
      AND p.day BETWEEN '20251001' AND '20260331' AND trim(p.doc_type, ' ') NOT LIKE 'Z%'
      AND c.doc_class IN ('invoice', 'credit_note', 'return')
      AND EXISTS (SELECT 1 FROM item_master i WHERE trim(i.item, ' ') = trim(p.item, ' ') AND trim(i.variant, ' ') = trim(p.variant, ' '))
)
SELECT company, item, coalesce(sum(qty) FILTER (sold), 0) AS sold_units, coalesce(sum(gross) FILTER (sold), 0) AS sold_gross,
       coalesce(-sum(qty) FILTER (NOT sold), 0) AS returned_units, coalesce(-sum(gross) FILTER (NOT sold), 0) AS returned_gross,
       CASE WHEN sum(gross) FILTER (sold) > 0
            THEN 100 * CAST(coalesce(-sum(gross) FILTER (NOT sold), 0) AS DOUBLE) / CAST(sum(gross) FILTER (sold) AS DOUBLE) END AS return_pct
FROM counted GROUP BY company, item
