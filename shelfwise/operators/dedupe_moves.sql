-- Stock movements with re-sent identical rows counted once.
SELECT DISTINCT move_id, trim(company, ' ') AS company, trim(store, ' ') AS store, trim(warehouse, ' ') AS warehouse,
       trim(item, ' ') AS item,
       CASE WHEN regexp_matches(day, '^[12][0-9]{7}$') THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END AS day,
       trim(move_type, ' ') AS move_type, direction, qty, cost
FROM stock_moves
