-- uses: silver_detalle_pedidos
-- The columns of silver_compaction that do not depend on files.
SELECT date_trunc('month', day)::DATE AS mes, count(*) AS filas, sum(cantidad)::BIGINT AS unidades,
    count(DISTINCT day)::INTEGER AS dias
FROM (SELECT (_source_modification_time AT TIME ZONE 'UTC')::DATE AS day, cantidad FROM silver_detalle_pedidos)
GROUP BY mes
