-- Why the bronze price rows of each snapshot do or don't reach gold.
WITH judged AS (
    SELECT *, data_referencia = max(data_referencia) OVER () AS is_latest FROM price_rows
)
SELECT
    origem_arquivo,
    count(*) AS bronze_rows,
    count(*) FILTER (data_referencia IS NULL) AS undated_rows,
    count(*) FILTER (NOT is_latest) AS older_rows,
    count(*) FILTER (is_latest AND valor_float IS NULL) AS unpriced_rows,
    count(*) FILTER (is_latest AND valor_float IS NOT NULL) AS gold_rows,
    count(*) - count(DISTINCT (marca, modelo, ano, combustivel, valor, data_consulta))
        AS repeated_rows,
    max(data_ingestao) AS last_ingestion
FROM judged
GROUP BY origem_arquivo
