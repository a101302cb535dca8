WITH
deliveries AS (
    SELECT 'clientes_raw' AS tabla, _ingested_at, _source_file, _source_modification_time FROM clientes_raw
    UNION ALL SELECT 'productos_raw', _ingested_at, _source_file, _source_modification_time FROM productos_raw
    UNION ALL SELECT 'pedidos_raw', _ingested_at, _source_file, _source_modification_time FROM pedidos_raw
    UNION ALL
    SELECT 'detalle_pedidos_raw', _ingested_at, _source_file, _source_modification_time FROM detalle_pedidos_raw
),
files AS (
    SELECT *, (epoch_us(_ingested_at) - epoch_us(_source_modification_time)) / 3.6e9 AS waited, count(*) AS filas
    FROM deliveries
    GROUP BY ALL
),
days AS (
    SELECT
        tabla, (_ingested_at AT TIME ZONE 'UTC')::DATE AS fecha_ingesta, count(*) AS archivos,
        sum(filas)::BIGINT AS filas, avg(waited) AS espera_promedio, max(waited) AS espera_maxima
    FROM files
    GROUP BY ALL
)
SELECT
    *,
    (fecha_ingesta - lag(fecha_ingesta) OVER (PARTITION BY tabla ORDER BY fecha_ingesta) - 1)::INTEGER AS dias_omitidos
FROM days
