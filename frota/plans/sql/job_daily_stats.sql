-- Runs, failures and durations per job and day.
SELECT
    job,
    started_at::DATE AS run_date,
    count(*) AS runs,
    count(*) FILTER (run_state = 'error') AS failed_runs,
    count(*) FILTER (run_state = 'running') AS unfinished_runs,
    avg(duration_s) FILTER (run_state = 'success') AS mean_duration_s,
    quantile_cont(duration_s, 0.95) FILTER (run_state = 'success') AS p95_duration_s
FROM run_states
GROUP BY ALL
