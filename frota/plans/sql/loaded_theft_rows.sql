-- Every usable bronze theft row, cleaned and keyed.
WITH filled AS (
    SELECT
        coalesce(marca, regexp_extract(col_0, '^{space}*(.*?)({space}|$)', 1)) AS brand,
        coalesce(modelo_susep, regexp_replace(col_0, '^{space}*.*?({space}|$)', '')) AS model,
        CASE WHEN isfinite(indice_roubo_percentual) THEN indice_roubo_percentual
            ELSE try_cast(replace(regexp_replace(col_1, '[^0-9,-]', '', 'g'), ',', '.') AS DOUBLE)
        END AS indice_roubo_pct,
        CASE WHEN isfinite(veiculos_expostos) THEN veiculos_expostos
            ELSE try_cast(replace(regexp_replace(col_2, '[^0-9,-]', '', 'g'), ',', '.') AS DOUBLE)
        END AS veiculos_expostos,
        CASE WHEN isfinite(numero_sinistros) THEN numero_sinistros
            ELSE try_cast(replace(regexp_replace(col_3, '[^0-9,-]', '', 'g'), ',', '.') AS DOUBLE)
        END AS sinistros,
        make_timestamp(epoch_us(data_extracao)) AS extracted_at,
        make_timestamp(epoch_us(data_ingestao)) AS loaded_at
    FROM raw_susep
    WHERE col_0 IS NULL OR upper(col_0) NOT LIKE 'FABRICANTE%'
)
SELECT
    upper(regexp_replace(brand, '^{space}+|{space}+$', '', 'g')) AS marca,
    regexp_replace(model, '^{space}+|{space}+$', '', 'g') AS modelo,
    regexp_replace(lower(translate(marca || ' ' || modelo, {accents})), '[^a-z0-9]+', '_', 'g')
        AS chave_join,
    indice_roubo_pct, veiculos_expostos, sinistros,
    sinistros / nullif(veiculos_expostos, 0) * 100 AS sinistro_rate_pct,
    extracted_at, loaded_at
FROM filled
WHERE marca <> '' AND modelo <> ''
