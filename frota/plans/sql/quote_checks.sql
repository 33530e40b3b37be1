-- Every quote with one flag per quality rule that it breaks.
SELECT
    *,
    vigencia_inicio IS NULL OR vigencia_fim IS NULL OR vigencia_fim < vigencia_inicio AS bad_period,
    valor_seguro IS NULL OR valor_seguro <= 0 AS bad_premium,
    seguradora_padrao IS NULL AS missing_insurer,
    modelo IS NULL OR NOT regexp_matches(modelo, '[a-zA-Z0-9]') AS missing_model
FROM quote_rows
