-- Per company, store, day and flag (stock-out: sold with stock <= 0; idle: no sale with stock > 0), over the whole
-- stored fact: warehouse-item keys flagged that day, their stock and stock value, and the longest run reaching the
-- day, counted from the latest run start (a flagged day whose previous calendar day is not flagged the same way).
WITH daily AS (
    SELECT company, store, warehouse, item, day, sum(qty_sold) AS qty_sold, sum(stock_available) AS stock_available,
           sum(stock_available * unit_cost) AS stock_value
    FROM rotation_facts GROUP BY ALL
),
f AS (
    SELECT * FROM (
        SELECT *, CASE WHEN qty_sold > 0 AND stock_available <= 0 THEN 'stock_out'
                       WHEN coalesce(qty_sold, 0) = 0 AND stock_available > 0 THEN 'idle' END AS flag
        FROM daily) x
    WHERE flag IS NOT NULL AND day IS NOT NULL
),
starts AS (
    SELECT a.company, a.store, a.warehouse, a.item, a.flag, a.day FROM f a
    WHERE NOT EXISTS (SELECT 1 FROM f b WHERE b.company IS NOT DISTINCT FROM a.company
                      AND b.store IS NOT DISTINCT FROM a.store AND b.warehouse IS NOT DISTINCT FROM a.warehouse
                      AND b.item IS NOT DISTINCT FROM a.item AND b.flag = a.flag AND b.day = a.day - 1)
),
run_days AS (
    SELECT f.*, f.day - (SELECT max(s.day) FROM starts s WHERE s.company IS NOT DISTINCT FROM f.company
                         AND s.store IS NOT DISTINCT FROM f.store AND s.warehouse IS NOT DISTINCT FROM f.warehouse
                         AND s.item IS NOT DISTINCT FROM f.item AND s.flag = f.flag AND s.day <= f.day) + 1 AS run_day
    FROM f
)
SELECT company, store, day, flag, count(*) AS items, CAST(sum(stock_available) AS DECIMAL(18,4)) AS stock_units,
       CAST(sum(stock_value) AS DECIMAL(18,4)) AS stock_value, max(run_day) AS longest_run_days
FROM run_days GROUP BY company, store, day, flag
