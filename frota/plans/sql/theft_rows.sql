-- The cleaned theft rows, of which the undated ones count as extracted at the run time.
SELECT
    * EXCLUDE (extracted_at, loaded_at),
    coalesce(extracted_at, TIMESTAMP '2025-12-01') AS data_extracao
FROM loaded_theft_rows
