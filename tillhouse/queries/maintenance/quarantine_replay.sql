-- uses: repaired_customers as silver_clientes, repaired_orders as silver_pedidos, fact_ventas
WITH sales AS (
    SELECT
        sale.*,
        buyer.segmento NOT IN ('Retail', 'Premium') AS by_customer,
        header.estado_pedido <> sale.estado_pedido AS by_order
    FROM fact_ventas AS sale
    JOIN first_customers AS buyer ON buyer.customer_id = sale.customer_key
    JOIN first_orders AS header ON header.order_id = sale.order_id
)
SELECT
    sales_key, order_id, customer_key, product_key, date_key, estado_pedido, monto_total,
    CASE WHEN NOT by_order THEN 'customer' WHEN NOT by_customer THEN 'order' ELSE 'both' END AS causa
FROM sales
WHERE by_customer OR by_order
