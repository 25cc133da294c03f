-- Runs, successes, failures and rows loaded per pipeline; rows from the last parsable
-- RECORDS_LOADED line, else the last Upsert line, else 0.
WITH r AS (
    SELECT pipeline, status,
           list_filter(list_transform(regexp_extract_all(log_text, 'RECORDS_LOADED:[ \t]*([^\s]*)', 1),
                                      lambda x: TRY_CAST(replace(x, ',', '') AS BIGINT)), lambda x: x IS NOT NULL) AS rec,
           list_filter(list_transform(regexp_extract_all(log_text, 'Upsert:[ \t]*([0-9][0-9,]*)', 1),
                                      lambda x: TRY_CAST(replace(x, ',', '') AS BIGINT)), lambda x: x IS NOT NULL) AS ups
    FROM load_ledger
)
SELECT pipeline, count(*) AS runs, count(*) FILTER (WHERE status = 'done') AS successes,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       CAST(coalesce(sum(coalesce(rec[-1], ups[-1], 0)), 0) AS BIGINT) AS total_records
FROM r GROUP BY pipeline
