-- The join keys that merge different spellings, under both key rules.
WITH spelled AS (
    SELECT 'raw_fipe' AS source_table, marca, modelo FROM raw_fipe
    UNION ALL
    SELECT 'raw_susep', marca, modelo_susep FROM raw_susep
),
ruled AS (
    SELECT
        *,
        marca || ' ' || modelo AS name,
        translate(name, {accents}) AS plain,
        unnest(['intended', 'as_written']) AS key_rule
    FROM spelled
    WHERE marca IS NOT NULL AND modelo IS NOT NULL
)
SELECT
    source_table,
    key_rule,
    regexp_replace(if(key_rule = 'intended', lower(plain), plain), '[^a-z0-9]+', '_', 'g')
        AS chave_join,
    count(DISTINCT (marca, modelo)) AS spellings,
    count(*) AS row_count,
    min(name) AS first_name,
    max(name) AS last_name
FROM ruled
GROUP BY ALL
HAVING spellings > 1
