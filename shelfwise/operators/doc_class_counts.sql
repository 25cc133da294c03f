-- Number of document types per class.
WITH f AS (SELECT trim(regexp_replace(upper(strip_accents(coalesce(description, ''))), '\s+', ' ', 'g')) AS d FROM doc_types)
SELECT CASE WHEN d LIKE '%NOTA CREDITO%' OR d LIKE '%NOTA DE CREDITO%' THEN 'credit_note'
            WHEN d LIKE '%NOTA DEBITO%' OR d LIKE '%NOTA DE DEBITO%' THEN 'debit_note'
            WHEN d LIKE '%DEVOLUCION%' THEN 'return'
            WHEN d LIKE '%FACTURA%' THEN 'invoice' ELSE 'other' END AS doc_class, count(*) AS n
FROM f GROUP BY 1
