WITH earlier AS ({{gold_cells}}), later AS ({{refreshed_gold_cells}})
SELECT
    tabla, clave,
    CASE WHEN count(earlier.clave) = 0 THEN 'added' WHEN count(later.clave) = 0 THEN 'removed' ELSE 'changed' END
        AS cambio,
    if(cambio = 'changed', string_agg(columna, ',' ORDER BY columna), NULL) AS columnas,
    if(tabla = 'fact_ventas', coalesce(max(later.monto_total), 0) - coalesce(max(earlier.monto_total), 0), NULL)
        ::DECIMAL(38, 2) AS diferencia
FROM earlier FULL JOIN later USING (tabla, clave, columna)
WHERE earlier.valor IS DISTINCT FROM later.valor
GROUP BY tabla, clave
