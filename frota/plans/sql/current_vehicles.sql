-- The gold view with one row per vehicle.
SELECT * EXCLUDE (grain)
FROM gold_rows
WHERE grain = 'vehicle'
