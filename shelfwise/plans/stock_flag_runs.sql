-- Runs of consecutive stock-out days (sold with stock <= 0) and idle days (no sale with stock > 0) per key
-- of the whole stored fact. A run starts on a flagged day whose previous calendar day is not flagged the same
-- way; it ends at the last consecutive day flagged the same way.
WITH daily AS (
    SELECT company, store, warehouse, item, day, sum(qty_sold) AS qty_sold, sum(stock_available) AS stock_available
    FROM rotation_facts GROUP BY ALL
),
flagged AS (
    SELECT company, store, warehouse, item, day,
           CASE WHEN qty_sold > 0 AND stock_available <= 0 THEN 'stock_out'
                WHEN coalesce(qty_sold, 0) = 0 AND stock_available > 0 THEN 'idle' END AS flag
    FROM daily
),
f AS (SELECT * FROM flagged WHERE flag IS NOT NULL AND day IS NOT NULL),
starts AS (
    SELECT a.* FROM f a
    WHERE NOT EXISTS (SELECT 1 FROM f b WHERE b.company IS NOT DISTINCT FROM a.company AND b.store IS NOT DISTINCT FROM a.store
                      AND b.warehouse IS NOT DISTINCT FROM a.warehouse AND b.item IS NOT DISTINCT FROM a.item AND b.flag = a.flag AND b.day = a.day - 1)
),
runs AS (
    SELECT s.company, s.store, s.warehouse, s.item, s.flag, s.day AS first_day,
           (SELECT min(e.day) FROM f e WHERE e.company IS NOT DISTINCT FROM s.company AND e.store IS NOT DISTINCT FROM s.store AND e.warehouse IS NOT DISTINCT FROM s.warehouse
              AND e.item IS NOT DISTINCT FROM s.item AND e.flag = s.flag AND e.day >= s.day
              AND NOT EXISTS (SELECT 1 FROM f n WHERE n.company IS NOT DISTINCT FROM e.company AND n.store IS NOT DISTINCT FROM e.store
                              AND n.warehouse IS NOT DISTINCT FROM e.warehouse AND n.item IS NOT DISTINCT FROM e.item AND n.flag = e.flag
                              AND n.day = e.day + 1)) AS last_day
    FROM starts s
),
last_read AS (SELECT company, max(day) AS last_read FROM rotation_facts GROUP BY company)
SELECT r.company, r.store, r.warehouse, r.item, r.flag, r.first_day, r.last_day,
       CAST(r.last_day - r.first_day + 1 AS BIGINT) AS days, r.last_day = l.last_read AS open_at_end
FROM runs r LEFT JOIN last_read l ON l.company = r.company
