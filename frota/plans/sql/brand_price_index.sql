-- A chained monthly price index per brand.
WITH relatives AS (
    SELECT
        *,
        CASE WHEN months_since = 1 AND valor_fipe / previous_price BETWEEN 0.5 AND 2
            THEN valor_fipe / previous_price
        END AS ratio
    FROM price_history
)
SELECT
    marca,
    data_referencia,
    count(ratio) AS matched_vehicles,
    coalesce(geomean(ratio), 1) AS monthly_link,
    100 * product(monthly_link) OVER (PARTITION BY marca ORDER BY data_referencia) AS price_index
FROM relatives
GROUP BY marca, data_referencia
