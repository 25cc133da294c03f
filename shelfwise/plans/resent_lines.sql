-- POS lines that equal a line loaded on an earlier UTC date in all but id and load time.
WITH sent AS (
    SELECT line_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS sent, company, store, day, net, gross,
           CAST(row(company, day, time, store, warehouse, till, item, variant, unit, doc_type, doc_no, invoice_no, accum_doc, seller,
                    seller_name, customer, branch, qty, price, discount, gross, net, tax, excise, cost) AS VARCHAR) AS body
    FROM pos_lines
),
firsts AS (SELECT body, min(sent) AS sent, arg_min(line_id, (sent, line_id)) AS original_id FROM sent GROUP BY body)
SELECT s.line_id, f.original_id, CAST(s.sent - f.sent AS INTEGER) AS days_after, trim(company, ' ') AS company, trim(store, ' ') AS store,
       CASE WHEN regexp_matches(day, '^[12][0-9]{7}$') THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END AS day, net, gross
FROM sent s JOIN firsts f ON f.body = s.body WHERE s.sent > f.sent
