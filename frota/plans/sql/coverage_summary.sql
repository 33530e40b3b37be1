-- What each insurer covers, from the quotes' JSON coverage lists.
WITH lists AS (
    SELECT
        seguradora_padrao,
        oferta_id,
        CASE WHEN json_valid(coberturas) THEN json_extract(coberturas, '$[*]') END AS items
    FROM quote_rows
    WHERE seguradora_padrao IS NOT NULL
),
listed AS (
    SELECT *, unnest(items) AS item
    FROM lists
    WHERE list_bool_and(list_transform(items, lambda item: json_type(item) = 'OBJECT'))
)
SELECT
    seguradora_padrao,
    lower(trim(item ->> 'tipo', ' ')) AS tipo,
    count(*) AS entries,
    count(DISTINCT oferta_id) AS offers,
    avg(try_cast((item -> 'limite')::VARCHAR AS DOUBLE)) AS mean_limit,
    max(try_cast((item -> 'limite')::VARCHAR AS DOUBLE)) AS max_limit
FROM listed
WHERE tipo <> '' AND json_type(item, '$.tipo') = 'VARCHAR'
GROUP BY ALL
