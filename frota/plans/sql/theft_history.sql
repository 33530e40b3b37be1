-- One cleaned theft row per key and time, which for undated rows is that of their load.
SELECT *, coalesce(extracted_at, loaded_at) AS data_extracao
FROM loaded_theft_rows
QUALIFY row_number() OVER (
    PARTITION BY chave_join, data_extracao
    ORDER BY marca, modelo, indice_roubo_pct, veiculos_expostos, sinistros
) = 1
