-- One state per run, from the log's records in both status vocabularies.
WITH records AS (
    SELECT
        run_id, job, error_message,
        make_timestamp(epoch_us(started_at)) AS began,
        make_timestamp(epoch_us(ended_at)) AS ended,
        CASE lower(trim(status, ' '))
            WHEN 'running' THEN 1 WHEN 'success' THEN 2 WHEN 'error' THEN 3 WHEN 'failed' THEN 3
        END AS severity
    FROM run_log
    WHERE run_id IS NOT NULL AND job IS NOT NULL AND began IS NOT NULL AND severity IS NOT NULL
)
SELECT
    run_id,
    min(job) AS job,
    ['running', 'success', 'error'][max(severity)] AS run_state,
    min(began) AS started_at,
    max(ended) FILTER (severity = worst AND severity > 1) AS ended_at,
    CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END
        AS duration_s,
    min(error_message) AS error_message
FROM (SELECT *, max(severity) OVER (PARTITION BY run_id) AS worst FROM records)
GROUP BY run_id
