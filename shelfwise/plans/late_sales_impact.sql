-- Net sales per store and day at the first and last daily load (12:00 UTC, five days back) and now.
WITH lines AS (
    SELECT trim(company, ' ') AS company, trim(store, ' ') AS store, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, net,
           loaded_at AT TIME ZONE 'UTC' AS loaded
    FROM pos_lines p
    WHERE regexp_matches(day, '^[12][0-9]{7}$') AND try_strptime(day, '%Y%m%d') IS NOT NULL AND trim(doc_type, ' ') NOT LIKE 'Z%'
      AND EXISTS (SELECT 1 FROM item_master i WHERE trim(i.item, ' ') = trim(p.item, ' ') AND trim(i.variant, ' ') = trim(p.variant, ' '))
)
SELECT company, store, day, coalesce(sum(net) FILTER (loaded < day + INTERVAL 36 HOUR), 0) AS first_net,
       coalesce(sum(net) FILTER (loaded < day + INTERVAL 132 HOUR), 0) AS last_net, sum(net) AS net,
       count(*) FILTER (loaded >= day + INTERVAL 132 HOUR) AS lines_missed, CAST(max(CAST(loaded AS DATE)) - day AS INTEGER) AS days_late
FROM lines GROUP BY company, store, day
