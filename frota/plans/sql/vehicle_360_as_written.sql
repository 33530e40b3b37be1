-- The legacy gold table. Its month word is a run of ASCII word characters, which loses March.
WITH dated AS (
    SELECT * FROM price_rows WHERE mes_extenso = regexp_extract(data_consulta, '\w+')
),
vehicles AS (
    SELECT
        regexp_replace(unaccented_name, '[^a-z0-9]+', '_', 'g') AS chave_join,
        data_referencia AS fipe_data_ref, marca, modelo, ano AS ano_modelo, combustivel,
        valor_float AS valor_fipe
    FROM dated
    WHERE data_referencia = (SELECT max(data_referencia) FROM dated) AND valor_float IS NOT NULL
)
SELECT
    * EXCLUDE (band),
    premio_mensal_medio * 12 / nullif(valor_fipe, 0) * 100 AS premio_anual_vs_valor_pct,
    coalesce(band, 'desconhecido') AS risco_bucket
FROM vehicles
LEFT JOIN legacy_figures USING (chave_join)
