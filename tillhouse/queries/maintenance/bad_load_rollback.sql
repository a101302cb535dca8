WITH
withdrawn AS (SELECT DATE '2024-11-22' + range::INTEGER AS day FROM range(7)),
earlier AS ({{silver_and_gold_rows}}),
later AS (
    WITH
    clientes_raw AS (FROM clientes_raw ANTI JOIN withdrawn ON day = (_ingested_at AT TIME ZONE 'UTC')::DATE),
    productos_raw AS (FROM productos_raw ANTI JOIN withdrawn ON day = (_ingested_at AT TIME ZONE 'UTC')::DATE),
    pedidos_raw AS (FROM pedidos_raw ANTI JOIN withdrawn ON day = (_ingested_at AT TIME ZONE 'UTC')::DATE),
    detalle_pedidos_raw AS (
        FROM detalle_pedidos_raw ANTI JOIN withdrawn ON day = (_ingested_at AT TIME ZONE 'UTC')::DATE
    )
    FROM ({{silver_and_gold_rows}})
)
SELECT
    tabla, clave,
    CASE WHEN earlier.fila IS NULL THEN 'added' WHEN later.fila IS NULL THEN 'removed' ELSE 'changed' END AS cambio,
    later._source_file,
    if(tabla = 'fact_ventas', coalesce(later.monto_total, 0) - coalesce(earlier.monto_total, 0), NULL)::DECIMAL(38, 2)
        AS diferencia
FROM earlier FULL JOIN later USING (tabla, clave)
WHERE earlier.fila IS DISTINCT FROM later.fila
