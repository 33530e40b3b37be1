-- Each key's runs of equal theft figures, with their validity periods.
WITH compared AS (
    SELECT
        *,
        [indice_roubo_pct, veiculos_expostos, sinistros] AS figures,
        lag(figures) OVER (PARTITION BY chave_join ORDER BY data_extracao) AS earlier
    FROM theft_observations
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (figures IS DISTINCT FROM earlier)
            OVER (PARTITION BY chave_join ORDER BY data_extracao) AS version
    FROM compared
)
SELECT
    chave_join,
    min(data_extracao) AS valid_from,
    lead(min(data_extracao)) OVER (PARTITION BY chave_join ORDER BY version) AS valid_to,
    indice_roubo_pct, veiculos_expostos, sinistros, sinistro_rate_pct,
    count(*) AS observations
FROM numbered
GROUP BY chave_join, version, indice_roubo_pct, veiculos_expostos, sinistros, sinistro_rate_pct
