-- uses: dim_cliente
WITH
active AS (
    SELECT customer_id
    FROM (FROM clientes_raw UNION ALL BY NAME FROM pedidos_raw)
    WHERE _source_modification_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND customer_id IS NOT NULL
),
layers AS (
    SELECT *, customer_id NOT IN (FROM active) AS borrado
    FROM (
        SELECT 'bronze' AS tabla, * FROM clientes_raw
        UNION ALL BY NAME SELECT 'silver' AS tabla, * FROM silver_clientes
        UNION ALL BY NAME
        SELECT 'quarantine' AS tabla, * FROM first_customers ANTI JOIN silver_clientes USING (customer_id)
        UNION ALL BY NAME SELECT 'gold' AS tabla, * FROM dim_cliente
    )
)
SELECT
    tabla, customer_id,
    if(borrado, NULL, nombre) AS nombre,
    if(borrado, NULL, apellido) AS apellido,
    if(borrado, NULL, nombre_completo) AS nombre_completo,
    if(borrado, NULL, email) AS email,
    pais, segmento, borrado
FROM layers
