-- One cleaned theft row per key and extraction time.
SELECT *
FROM theft_rows
QUALIFY row_number() OVER (
    PARTITION BY chave_join, data_extracao
    ORDER BY marca, modelo, indice_roubo_pct, veiculos_expostos, sinistros
) = 1
