-- How late each source's rows are loaded, per month of loading.
WITH loads AS (
    SELECT 'raw_fipe' AS source_table, data_ingestao, last_day(data_referencia) AS due
    FROM price_rows
    UNION ALL
    SELECT
        'raw_susep',
        make_timestamp(epoch_us(data_ingestao)),
        make_timestamp(epoch_us(data_extracao))::DATE
    FROM raw_susep
    UNION ALL
    SELECT 'raw_seguros', data_ingestao, vigencia_inicio FROM quote_rows
),
delays AS (
    SELECT *, if(data_ingestao::DATE < due, 0, data_ingestao::DATE - due)::INT AS delay FROM loads
)
SELECT
    source_table,
    date_trunc('month', data_ingestao)::DATE AS load_month,
    count(*) AS row_count,
    count(*) FILTER (due IS NULL) AS undated_rows,
    count(*) FILTER (delay > 7) AS late_rows,
    avg(delay) AS mean_delay_days,
    max(delay) AS max_delay_days
FROM delays
GROUP BY ALL
