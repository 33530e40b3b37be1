-- The stored run log after all records were appended.
SELECT
    run_id, job, status,
    make_timestamp(epoch_us(started_at)) AS started_at,
    make_timestamp(epoch_us(ended_at)) AS ended_at,
    error_message,
    make_timestamp(epoch_us(started_at))::DATE AS run_date
FROM run_log
