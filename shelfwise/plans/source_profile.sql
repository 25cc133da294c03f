-- POS profile per company and warehouse, with distinct stores of the company.
WITH p AS (SELECT trim(company, ' ') AS company, trim(warehouse, ' ') AS warehouse, trim(store, ' ') AS store, * EXCLUDE (company, warehouse, store) FROM pos_lines),
s AS (SELECT company, count(DISTINCT store) AS stores FROM p GROUP BY 1)
SELECT p.company, p.warehouse, count(*) AS rows, CAST(sum(gross) AS DECIMAL(18,4)) AS gross,
       CAST(sum(net) AS DECIMAL(18,4)) AS net, CAST(sum(net + coalesce(tax, 0)) AS DECIMAL(18,4)) AS net_plus_tax,
       min(discount) AS discount_min, max(discount) AS discount_max, avg(CAST(discount AS DOUBLE)) AS discount_mean,
       any_value(s.stores) AS stores
FROM p JOIN s USING (company) GROUP BY 1, 2
