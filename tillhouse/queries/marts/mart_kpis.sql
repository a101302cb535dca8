-- uses: fact_ventas
SELECT
    coalesce(sum(monto_total), 0) AS ventas,
    count(DISTINCT order_id) AS pedidos,
    coalesce(sum(cantidad), 0)::BIGINT AS unidades,
    ventas::DOUBLE / nullif(pedidos, 0) AS ticket_promedio,
    count(DISTINCT customer_key) AS clientes,
    count(DISTINCT product_key) AS productos
FROM fact_ventas
