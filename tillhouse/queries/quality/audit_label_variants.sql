-- uses: silver_clientes, silver_productos, silver_pedidos
WITH labels (columna, variante) AS (
    SELECT 'pais', pais FROM silver_clientes
    UNION ALL SELECT 'ciudad', ciudad FROM silver_clientes
    UNION ALL SELECT 'categoria', categoria FROM silver_productos
    UNION ALL SELECT 'subcategoria', subcategoria FROM silver_productos
    UNION ALL SELECT 'proveedor', proveedor FROM silver_productos
    UNION ALL SELECT 'canal_venta', canal_venta FROM silver_pedidos
)
SELECT
    columna, variante,
    first(variante) OVER (
        PARTITION BY columna, regexp_replace(strip_accents(lower(variante)), '[\pZ\t]', '', 'g')
        ORDER BY filas DESC, variante
    ) AS habitual,
    filas
FROM (SELECT columna, variante, count(*) AS filas FROM labels GROUP BY ALL)
QUALIFY variante <> habitual
