-- Each job's unbroken series of failed runs.
WITH finished AS (
    SELECT
        *,
        count(*) FILTER (run_state = 'success')
            OVER (PARTITION BY job ORDER BY started_at, run_id) AS successes
    FROM run_states
    WHERE run_state <> 'running'
)
SELECT
    f.job,
    first(f.run_id ORDER BY f.started_at, f.run_id) AS first_run_id,
    min(f.started_at) AS opened_at,
    count(*) AS failed_runs,
    min(s.started_at) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(opened_at)) / 1e6 AS outage_s,
    failed_runs >= 4 AS critical
FROM finished f
LEFT JOIN finished s ON s.job = f.job AND s.run_state = 'success' AND s.successes = f.successes + 1
WHERE f.run_state = 'error'
GROUP BY f.job, f.successes
