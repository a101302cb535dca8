-- uses: fact_candidates
WITH judged (tabla, clave, rules) AS (
    SELECT 'dim_cliente', customer_key, [
        ('customer_key_no_nulo', 'fail', customer_key IS NOT NULL),
        ('segmento_dimension_valido', 'warn', segmento IN ('Retail', 'Premium'))
    ] FROM dim_cliente
    UNION ALL
    SELECT 'dim_producto', product_key, [
        ('product_key_no_nulo', 'fail', product_key IS NOT NULL),
        ('precio_lista_positivo', 'warn', precio_lista > 0)
    ] FROM dim_producto
    UNION ALL
    SELECT 'dim_fecha', date_key, [
        ('date_key_no_nulo', 'fail', date_key IS NOT NULL),
        ('anio_valido', 'warn', anio >= 2020)
    ] FROM dim_fecha
    UNION ALL
    SELECT 'fact_ventas', sales_key, [
        ('llaves_dimensionales_presentes', 'fail', list_count([customer_key, product_key, date_key]) = 3),
        ('cantidad_fact_positiva', 'drop', cantidad > 0),
        ('precio_fact_positivo', 'drop', precio_unitario > 0),
        ('descuento_fact_en_rango', 'drop', descuento BETWEEN 0 AND 1),
        ('monto_total_no_negativo', 'drop', monto_total >= 0),
        ('total_cabecera_no_negativo', 'warn', total_pedido >= 0)
    ] FROM fact_candidates
)
SELECT tabla, clave, rule[1] AS regla, rule[2] AS severidad, rule[3] IS NOT TRUE AS broken
FROM (SELECT tabla, clave, unnest(rules) AS rule FROM judged)
