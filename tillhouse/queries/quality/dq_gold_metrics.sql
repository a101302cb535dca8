-- uses: gold_verdicts
SELECT tabla, regla, severidad, count(*) FILTER (NOT broken) AS cumplidas, count(*) FILTER (broken) AS incumplidas
FROM (VALUES
    ('dim_cliente', 'customer_key_no_nulo', 'fail'),
    ('dim_cliente', 'segmento_dimension_valido', 'warn'),
    ('dim_producto', 'product_key_no_nulo', 'fail'),
    ('dim_producto', 'precio_lista_positivo', 'warn'),
    ('dim_fecha', 'date_key_no_nulo', 'fail'),
    ('dim_fecha', 'anio_valido', 'warn'),
    ('fact_ventas', 'llaves_dimensionales_presentes', 'fail'),
    ('fact_ventas', 'cantidad_fact_positiva', 'drop'),
    ('fact_ventas', 'precio_fact_positivo', 'drop'),
    ('fact_ventas', 'descuento_fact_en_rango', 'drop'),
    ('fact_ventas', 'monto_total_no_negativo', 'drop'),
    ('fact_ventas', 'total_cabecera_no_negativo', 'warn')
) AS rules (tabla, regla, severidad)
LEFT JOIN gold_verdicts USING (tabla, regla, severidad)
GROUP BY ALL
