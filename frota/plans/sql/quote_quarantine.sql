-- The quotes that break a quality rule, with the rules' names.
SELECT
    oferta_id, modelo, seguradora, premium_text AS valor_seguro, origem_arquivo,
    concat_ws(
        ',',
        CASE WHEN bad_period THEN 'bad_period' END,
        CASE WHEN bad_premium THEN 'bad_premium' END,
        CASE WHEN missing_insurer THEN 'missing_insurer' END,
        CASE WHEN missing_model THEN 'missing_model' END
    ) AS reasons
FROM quote_checks
WHERE reasons <> ''
