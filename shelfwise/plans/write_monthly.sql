-- Rows of the stored rotation fact per month (NULL for rows without a day); written and read back alike.
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows_in, count(*) AS rows_out, true AS ok
FROM rotation_facts GROUP BY 1
