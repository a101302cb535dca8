-- uses: numbered_orders
WITH steps AS (
    SELECT
        order_id,
        lag(estado_pedido) OVER arriving AS estado_anterior,
        estado_pedido AS estado_nuevo,
        epoch_us(_source_modification_time) - epoch_us(lag(_source_modification_time) OVER arriving) AS elapsed
    FROM numbered_orders
    WHERE estado_pedido <> ''
    WINDOW arriving AS (PARTITION BY order_id ORDER BY arrival)
)
SELECT
    estado_anterior, estado_nuevo,
    count(*) AS transiciones,
    count(DISTINCT order_id) AS pedidos,
    avg(elapsed) / 3600e6 AS horas_promedio
FROM steps
WHERE estado_anterior <> estado_nuevo
GROUP BY estado_anterior, estado_nuevo
