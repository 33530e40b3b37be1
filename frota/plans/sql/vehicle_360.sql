-- The gold table: one row per priced row of the latest month.
SELECT * EXCLUDE (grain)
FROM gold_rows
WHERE grain = 'row'
