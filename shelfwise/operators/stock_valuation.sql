-- Stock value per company, store and month by three methods.
SELECT trim(company, ' ') AS company, trim(store, ' ') AS store,
       CAST(strptime(trim(month, ' ') || '01', '%Y%m%d') AS DATE) AS month,
       CAST(coalesce(sum(available * unit_cost), 0) AS DECIMAL(38,8)) AS value_available,
       CAST(coalesce(sum(on_hand * CASE WHEN unit_cost IS NOT NULL AND unit_cost <> 0 THEN unit_cost ELSE last_cost END), 0)
            AS DECIMAL(38,8)) AS value_on_hand,
       CAST(coalesce(sum(booked_value), 0) AS DECIMAL(18,4)) AS value_booked
FROM stock_snapshots GROUP BY 1, 2, 3
