-- Each job's grade by its last run.
SELECT
    job, run_id, run_state, started_at,
    CASE
        WHEN run_state = 'error' THEN 'FAIL'
        WHEN run_state = 'running' OR started_at < TIMESTAMP '2025-11-30' THEN 'WARN'
        ELSE 'OK'
    END AS health,
    max(started_at) FILTER (run_state = 'success') OVER (PARTITION BY job) AS last_success_at
FROM run_states
WHERE started_at <= TIMESTAMP '2025-12-01'
QUALIFY row_number() OVER (PARTITION BY job ORDER BY started_at DESC, run_id DESC) = 1
