-- Stock, stock value, sales and days of stock (7-day cover) per company, store, day and level-1 line
-- of the whole stored fact; the trailing sales are a correlated sum over the line's calendar days.
WITH per_item AS (
    SELECT company, store, line1, day, item,
           sum(stock_available) AS stock_units, sum(stock_available * unit_cost) AS stock_value,
           sum(qty_sold) AS qty_sold, sum(revenue) AS revenue
    FROM rotation_facts GROUP BY ALL
),
per_line AS (
    SELECT company, store, line1, day, count(*) AS items, count(*) FILTER (WHERE stock_units > 0) AS items_in_stock,
           CAST(sum(stock_units) AS DECIMAL(18,4)) AS stock_units, CAST(sum(stock_value) AS DECIMAL(18,4)) AS stock_value,
           CAST(sum(qty_sold) AS DECIMAL(18,4)) AS qty_sold, CAST(sum(revenue) AS DECIMAL(18,4)) AS revenue
    FROM per_item GROUP BY ALL
),
cover AS (
    SELECT l.*,
           (SELECT CAST(sum(p.qty_sold) AS DECIMAL(18,4)) FROM per_line p
            WHERE p.company = l.company AND p.store = l.store AND p.line1 IS NOT DISTINCT FROM l.line1
              AND p.day BETWEEN l.day - 6 AND l.day) AS sold_trailing
    FROM per_line l
)
SELECT company, store, day, line1, items, items_in_stock, stock_units, stock_value, qty_sold, revenue, sold_trailing,
       CASE WHEN sold_trailing > 0 THEN CAST(stock_units AS DOUBLE) * 7.0 / CAST(sold_trailing AS DOUBLE) END
           AS days_of_stock
FROM cover
