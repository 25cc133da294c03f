-- Latest attempt per company, pipeline and day (latest start, then higher run id).
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY company, pipeline, day ORDER BY started_at DESC, run_id DESC) AS rn,
           count(*) OVER (PARTITION BY company, pipeline, day) AS attempts
    FROM load_ledger
)
SELECT company, pipeline, day, status, rows, substr(error, 1, 4000) AS error, attempts FROM r WHERE rn = 1
