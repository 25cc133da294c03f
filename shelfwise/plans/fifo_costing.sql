-- First in, first out over 2026-01-01..2026-03-31: each receipt and issue is a stretch of units; overlaps say what an issue cost.
WITH moves AS (
    SELECT DISTINCT move_id, trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
           trim(item, ' ') AS item, day, trim(move_type, ' ') AS move_type, direction, qty, unit_cost, cost
    FROM stock_moves
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL AND day BETWEEN '20260101' AND '20260331' AND qty > 0
),
opening AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse, trim(item, ' ') AS item,
           sum(on_hand) AS qty, coalesce(max(unit_cost), 0) AS unit_cost
    FROM stock_snapshots WHERE trim(month, ' ') = '202512' GROUP BY 1, 2, 3, 4 HAVING sum(on_hand) > 0
),
received AS (
    SELECT company, store, warehouse, item, '' AS day, 0 AS move_id, qty, unit_cost FROM opening
    UNION ALL SELECT company, store, warehouse, item, day, move_id, qty, coalesce(unit_cost, 0) FROM moves WHERE direction = 1
),
ins AS (SELECT *, sum(qty) OVER (PARTITION BY company, store, warehouse, item ORDER BY day, move_id ROWS UNBOUNDED PRECEDING) AS till FROM received),
outs AS (
    SELECT *, sum(qty) OVER (PARTITION BY company, store, warehouse, item ORDER BY day, move_id ROWS UNBOUNDED PRECEDING) AS till
    FROM moves WHERE direction = 2
),
used AS (
    SELECT i.company, i.store, i.warehouse, i.item, o.move_type = 'RV' AS sale,
           CAST(least(i.till, o.till) - greatest(i.till - i.qty, o.till - o.qty) AS DECIMAL(18,4)) AS units, i.unit_cost
    FROM ins i JOIN outs o ON i.company = o.company AND i.store = o.store AND i.warehouse = o.warehouse AND i.item = o.item
         AND i.till > o.till - o.qty AND o.till > i.till - i.qty
),
u AS (
    SELECT company, store, warehouse, item, sum(units) AS units, sum(units * unit_cost) AS value,
           coalesce(sum(CASE WHEN sale THEN units * unit_cost END), 0) AS cogs FROM used GROUP BY 1, 2, 3, 4
),
i AS (SELECT company, store, warehouse, item, sum(qty) AS units, sum(CAST(qty AS DECIMAL(18,4)) * unit_cost) AS value FROM ins GROUP BY 1, 2, 3, 4),
o AS (
    SELECT company, store, warehouse, item, sum(qty) AS units, sum(CASE WHEN move_type = 'RV' THEN cost END) AS booked
    FROM outs GROUP BY 1, 2, 3, 4
)
SELECT company, store, warehouse, item, coalesce(u.cogs, 0) AS cogs, coalesce(u.value - u.cogs, 0) AS other_cost,
       coalesce(o.booked, 0) AS booked_cogs, coalesce(o.units, 0) - coalesce(u.units, 0) AS short_units,
       coalesce(i.units, 0) - coalesce(u.units, 0) AS closing_units, coalesce(i.value, 0) - coalesce(u.value, 0) AS closing_value
FROM i FULL JOIN o USING (company, store, warehouse, item) LEFT JOIN u USING (company, store, warehouse, item)
