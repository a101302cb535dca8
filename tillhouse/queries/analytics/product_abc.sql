-- uses: mart_inventory
SELECT
    product_key, ventas,
    sum(ventas) OVER (ORDER BY ventas DESC, product_key) AS acumulado,
    CASE
        WHEN 100 * (acumulado - ventas) < 80 * sum(ventas) OVER () THEN 'A'
        WHEN 100 * (acumulado - ventas) < 95 * sum(ventas) OVER () THEN 'B'
        ELSE 'C'
    END AS clase
FROM mart_inventory
