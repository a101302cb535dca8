-- uses: fact_ventas
SELECT
    estado_pedido,
    count(DISTINCT order_id) AS pedidos,
    count(*) AS lineas,
    sum(monto_total) AS ventas,
    coalesce(sum(total_pedido) FILTER (line_number = 1), 0) AS total_cabecera
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS line_number FROM fact_ventas)
GROUP BY estado_pedido
