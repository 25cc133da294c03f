-- POS lines per document type that is unknown or classed as other.
WITH f AS (SELECT trim(code, ' ') AS code,
                  trim(regexp_replace(upper(strip_accents(coalesce(description, ''))), '\s+', ' ', 'g')) AS d FROM doc_types),
c AS (SELECT code, CASE WHEN d LIKE '%NOTA CREDITO%' OR d LIKE '%NOTA DE CREDITO%' THEN 'credit_note'
                        WHEN d LIKE '%NOTA DEBITO%' OR d LIKE '%NOTA DE DEBITO%' THEN 'debit_note'
                        WHEN d LIKE '%DEVOLUCION%' THEN 'return'
                        WHEN d LIKE '%FACTURA%' THEN 'invoice' ELSE 'other' END AS cls FROM f)
SELECT trim(p.doc_type, ' ') AS doc_type, count(*) AS n
FROM pos_lines p LEFT JOIN c ON c.code = trim(p.doc_type, ' ')
WHERE c.cls IS NULL OR c.cls = 'other'
GROUP BY 1
