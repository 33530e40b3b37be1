-- The violations of every quality rule in the three sources.
WITH counted AS (
    SELECT 'raw_fipe' AS source_table, count(*) AS checked_rows, MAP {
        'missing_name': count(*) FILTER (
            regexp_full_match(coalesce(marca, ''), '{space}*')
            OR regexp_full_match(coalesce(modelo, ''), '{space}*')
        ),
        'bad_price': count(*) FILTER (valor_float IS NULL OR valor_float = 0),
        'bad_month': count(*) FILTER (data_referencia IS NULL),
        'missing_year': count(*) FILTER (ano IS NULL)
    } AS failures
    FROM price_rows
    UNION ALL
    SELECT 'raw_susep', count(*), MAP {
        'missing_name': count(*) FILTER (
            regexp_full_match(coalesce(marca, ''), '{space}*')
            OR regexp_full_match(coalesce(modelo_susep, ''), '{space}*')
        ),
        'bad_index': count(*) - count(*) FILTER (indice_roubo_percentual BETWEEN 0 AND 100),
        'bad_exposure':
            count(*) - count(*) FILTER (veiculos_expostos > 0 AND NOT isnan(veiculos_expostos)),
        'missing_time': count(*) FILTER (data_extracao IS NULL)
    }
    FROM raw_susep
    UNION ALL
    SELECT 'raw_seguros', count(*), MAP {
        'bad_period': count(*) FILTER (bad_period),
        'bad_premium': count(*) FILTER (bad_premium),
        'missing_insurer': count(*) FILTER (missing_insurer),
        'missing_model': count(*) FILTER (missing_model)
    }
    FROM quote_checks
)
SELECT
    source_table,
    unnest(map_keys(failures)) AS rule_name,
    checked_rows,
    unnest(map_values(failures)) AS failed_rows,
    unnest(map_values(failures)) / nullif(checked_rows, 0) * 100 AS failed_pct
FROM counted
