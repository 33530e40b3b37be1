-- The three insurers with the lowest mean premium for each model.
SELECT
    chave_modelo,
    row_number() OVER (
        PARTITION BY chave_modelo ORDER BY round(avg(valor_seguro), 7), seguradora_padrao
    )::INT AS place,
    seguradora_padrao,
    count(*) AS quotes,
    avg(valor_seguro) AS mean_premium,
    mean_premium * sum(count(*)) OVER model / sum(sum(valor_seguro)) OVER model AS market_ratio
FROM priced_quotes
WHERE seguradora_padrao IS NOT NULL
GROUP BY chave_modelo, seguradora_padrao
WINDOW model AS (PARTITION BY chave_modelo)
QUALIFY place <= 3
