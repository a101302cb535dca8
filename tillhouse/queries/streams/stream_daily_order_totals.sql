-- uses: silver_pedidos
SELECT
    fecha_pedido, canal_venta,
    count(*) FILTER (on_time) AS pedidos,
    coalesce(sum(total_pedido) FILTER (on_time), 0) AS total,
    count(*) FILTER (NOT on_time) AS pedidos_tardios,
    coalesce(sum(total_pedido) FILTER (NOT on_time), 0) AS total_tardio
FROM (SELECT *, make_timestamp(epoch_us(_source_modification_time)) < fecha_pedido + 3 AS on_time FROM silver_pedidos)
WHERE fecha_pedido IS NOT NULL
GROUP BY fecha_pedido, canal_venta
