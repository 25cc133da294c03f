-- Document types with their class; accents, case and repeated spaces ignored, first match wins.
WITH f AS (SELECT code, description,
                  trim(regexp_replace(upper(strip_accents(coalesce(description, ''))), '\s+', ' ', 'g')) AS d
           FROM doc_types)
SELECT code, description,
       CASE WHEN d LIKE '%NOTA CREDITO%' OR d LIKE '%NOTA DE CREDITO%' THEN 'credit_note'
            WHEN d LIKE '%NOTA DEBITO%' OR d LIKE '%NOTA DE DEBITO%' THEN 'debit_note'
            WHEN d LIKE '%DEVOLUCION%' THEN 'return'
            WHEN d LIKE '%FACTURA%' THEN 'invoice' ELSE 'other' END AS doc_class
FROM f
