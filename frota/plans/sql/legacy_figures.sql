-- Theft figures and insurance statistics per legacy key, with the legacy defects.
WITH altered AS (
    SELECT
        upper(regexp_replace(coalesce(marca, '0'), '^{space}+|{space}+$', '', 'g')) AS brand,
        regexp_replace(modelo_susep, '^{space}+|{space}+$', '', 'g') AS model,
        list_transform(
            [indice_roubo_percentual, veiculos_expostos, numero_sinistros],
            lambda figure, place: CASE WHEN isfinite(figure)
                THEN regexp_replace(figure::VARCHAR, '\.0$|\.|e-.*', '', 'g')::DOUBLE ELSE place
            END
        ) AS figures,
        coalesce(make_timestamp(epoch_us(data_extracao)), TIMESTAMP '2025-12-01') AS extracted
    FROM raw_susep
),
theft AS (
    SELECT
        regexp_replace(translate(brand || ' ' || model, {accents}), '[^a-z0-9]+', '_', 'g')
            AS chave_join,
        figures[1] AS indice_roubo_pct,
        figures[3] / nullif(figures[2], 0) * 100 AS sinistro_rate_pct,
        figures[2] AS veiculos_expostos,
        figures[3] AS sinistros,
        extracted AS susep_data_extracao
    FROM altered
    WHERE brand <> '' AND model <> ''
    QUALIFY row_number() OVER (
        PARTITION BY chave_join ORDER BY extracted DESC, brand, model, figures
    ) = 1
),
insurance AS (
    SELECT
        regexp_replace(' ' || modelo_slug, '[^a-z0-9]+', '_', 'g') AS chave_join,
        count(DISTINCT seguradora_padrao) AS qtd_seguradoras,
        avg(valor_seguro) AS premio_mensal_medio,
        stddev_samp(valor_seguro) AS premio_mensal_dp,
        avg(franquia_valor) AS franquia_media,
        max(data_ingestao) AS seg_ult_extracao
    FROM quote_rows
    GROUP BY chave_join
)
SELECT * EXCLUDE (band_rank, low, high)
FROM theft
FULL JOIN insurance USING (chave_join)
LEFT JOIN risk_bands ON indice_roubo_pct >= low AND indice_roubo_pct < high
