-- Stock per key and month: summed available, highest unit cost, latest valid dates.
WITH s AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month,
           available, unit_cost,
           CASE WHEN regexp_matches(trim(last_purchase, ' '), '^[12][0-9]{7}$') THEN CAST(try_strptime(trim(last_purchase, ' '), '%Y%m%d') AS DATE) END AS lp,
           CASE WHEN regexp_matches(trim(last_receipt, ' '), '^[12][0-9]{7}$') THEN CAST(try_strptime(trim(last_receipt, ' '), '%Y%m%d') AS DATE) END AS lr,
           CASE WHEN regexp_matches(trim(last_sale, ' '), '^[12][0-9]{7}$') THEN CAST(try_strptime(trim(last_sale, ' '), '%Y%m%d') AS DATE) END AS ls
    FROM stock_snapshots
)
SELECT company, store, warehouse, item, month, CAST(sum(available) AS DECIMAL(18,4)) AS available,
       max(unit_cost) AS unit_cost, max(lp) AS last_purchase, max(lr) AS last_receipt, max(ls) AS last_sale
FROM s GROUP BY 1, 2, 3, 4, 5
