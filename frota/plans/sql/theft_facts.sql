-- Each model's last theft figures of every month.
SELECT
    sha256('id_modelo|' || chave_join)[:32] AS id_modelo,
    chave_join,
    date_trunc('month', data_extracao)::DATE AS theft_month,
    indice_roubo_pct,
    sinistro_rate_pct
FROM theft_history
QUALIFY data_extracao = max(data_extracao) OVER (PARTITION BY chave_join, theft_month)
