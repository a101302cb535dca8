WITH checked (tabla, _source_file, fields) AS (
    SELECT 'clientes_raw', _source_file, [
        ('fecha_registro', fecha_registro IS NOT NULL AND strftime(TRY_CAST(fecha_registro AS DATE), '%Y-%m-%d')
            IS DISTINCT FROM fecha_registro OR fecha_registro LIKE '0000%')
    ] FROM clientes_raw
    UNION ALL
    SELECT 'productos_raw', _source_file, [
        ('precio_unitario', precio_unitario IS NOT NULL
            AND TRY_CAST(precio_unitario::VARCHAR AS DECIMAL(18, 2)) IS NULL),
        ('stock_actual', stock_actual IS NOT NULL AND TRY_CAST(stock_actual AS INTEGER) IS NULL)
    ] FROM productos_raw
    UNION ALL
    SELECT 'pedidos_raw', _source_file, [
        ('fecha_pedido', fecha_pedido IS NOT NULL AND strftime(TRY_CAST(fecha_pedido AS DATE), '%Y-%m-%d')
            IS DISTINCT FROM fecha_pedido OR fecha_pedido LIKE '0000%'),
        ('total_pedido', total_pedido IS NOT NULL AND TRY_CAST(total_pedido::VARCHAR AS DECIMAL(18, 2)) IS NULL)
    ] FROM pedidos_raw
    UNION ALL
    SELECT 'detalle_pedidos_raw', _source_file, [
        ('cantidad', cantidad IS NOT NULL AND TRY_CAST(cantidad AS INTEGER) IS NULL),
        ('precio_unitario', precio_unitario IS NOT NULL
            AND TRY_CAST(precio_unitario::VARCHAR AS DECIMAL(18, 2)) IS NULL),
        ('descuento', descuento IS NOT NULL AND TRY_CAST(descuento::VARCHAR AS DECIMAL(9, 4)) IS NULL)
    ] FROM detalle_pedidos_raw
)
SELECT tabla, field[1] AS columna, _source_file, count(*) FILTER (field[2]) AS fallidos, count(*) AS filas
FROM (SELECT tabla, _source_file, unnest(fields) AS field FROM checked)
GROUP BY ALL
HAVING fallidos > 0
