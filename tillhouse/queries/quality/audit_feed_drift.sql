-- uses: cleaned_customers, cleaned_products, cleaned_orders, cleaned_lines
WITH
cells (tabla, columna, valor, ingested) AS (
    SELECT 'clientes_raw', unnest(['pais', 'segmento']), unnest([pais, segmento]), _ingested_at FROM cleaned_customers
    UNION ALL
    SELECT 'productos_raw', unnest(['categoria', 'proveedor']), unnest([categoria, proveedor]), _ingested_at
    FROM cleaned_products
    UNION ALL
    SELECT 'pedidos_raw', unnest(['canal_venta', 'estado_pedido']), unnest([canal_venta, estado_pedido]), _ingested_at
    FROM cleaned_orders
    UNION ALL
    SELECT
        'detalle_pedidos_raw', unnest(['product_id', 'cantidad', 'descuento']),
        unnest([product_id::VARCHAR, cantidad::VARCHAR, descuento::VARCHAR]), _ingested_at
    FROM cleaned_lines
),
counts AS (
    SELECT tabla, columna, valor, date_trunc('month', ingested AT TIME ZONE 'UTC')::DATE AS mes, count(*) AS n
    FROM cells
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        n / sum(n) OVER (PARTITION BY tabla, columna, mes) AS share,
        dense_rank() OVER (PARTITION BY tabla, columna ORDER BY mes) AS place,
        mes = min(mes) OVER (PARTITION BY tabla, columna, valor) AS is_new
    FROM counts
),
moves AS (
    SELECT tabla, columna, place, valor, abs(sum(share)) AS moved
    FROM (
        SELECT tabla, columna, place, valor, share FROM shares
        UNION ALL SELECT tabla, columna, place + 1, valor, -share FROM shares
    )
    GROUP BY ALL
),
distances AS (SELECT tabla, columna, place, sum(moved) / 2 AS distancia FROM moves WHERE place > 1 GROUP BY ALL)
SELECT tabla, columna, mes, sum(n)::BIGINT AS filas, count(*) FILTER (is_new) AS valores_nuevos, distancia
FROM shares LEFT JOIN distances USING (tabla, columna, place)
GROUP BY ALL
