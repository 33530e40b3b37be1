-- Moves between risk bands, per month.
WITH banded AS (
    SELECT
        chave_join,
        valid_from,
        coalesce(band, 'desconhecido') AS to_bucket,
        lag(to_bucket) OVER (PARTITION BY chave_join ORDER BY valid_from) AS from_bucket
    FROM theft_versions
    LEFT JOIN risk_bands
        ON coalesce(indice_roubo_pct, sinistro_rate_pct) >= low
        AND coalesce(indice_roubo_pct, sinistro_rate_pct) < high
)
SELECT
    date_trunc('month', valid_from)::DATE AS change_month,
    from_bucket,
    to_bucket,
    count(*) AS moves,
    count(DISTINCT chave_join) AS models
FROM banded
WHERE from_bucket <> to_bucket
GROUP BY ALL
