-- The gold view of every month, from what was known at that month's end.
WITH months AS (
    SELECT
        *,
        data_referencia + INTERVAL 1 MONTH AS cutoff,
        lower(regexp_replace(modelo, '[^a-zA-Z0-9]+', '_', 'g')) AS chave_modelo
    FROM monthly_prices
),
known AS (
    SELECT
        m.chave_modelo,
        cutoff,
        count(DISTINCT seguradora_padrao) AS qtd_seguradoras,
        avg(valor_seguro) AS premio_mensal_medio
    FROM (SELECT DISTINCT chave_modelo, cutoff FROM months) m
    JOIN quote_rows q ON q.chave_modelo = m.chave_modelo AND q.data_ingestao < cutoff
    GROUP BY ALL
)
SELECT
    m.chave_join, ano_modelo, combustivel, data_referencia, valor_fipe, indice_roubo_pct,
    sinistro_rate_pct, qtd_seguradoras, premio_mensal_medio,
    premio_mensal_medio * 12 / valor_fipe * 100 AS premio_anual_vs_valor_pct,
    coalesce(band, 'desconhecido') AS risco_bucket
FROM months m
LEFT JOIN known USING (chave_modelo, cutoff)
LEFT JOIN theft_versions v
    ON v.chave_join = m.chave_join AND valid_from < cutoff AND coalesce(valid_to >= cutoff, true)
LEFT JOIN risk_bands
    ON coalesce(indice_roubo_pct, sinistro_rate_pct) >= low
    AND coalesce(indice_roubo_pct, sinistro_rate_pct) < high
