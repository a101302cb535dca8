-- uses: fact_ventas
SELECT *, miembros_con_ventas / nullif(miembros, 0) AS cobertura
FROM (
    SELECT
        'dim_cliente' AS tabla,
        (SELECT count(*) FROM dim_cliente) AS miembros,
        (SELECT count(*) FROM dim_cliente SEMI JOIN fact_ventas USING (customer_key)) AS miembros_con_ventas,
        (SELECT count(*) FROM fact_ventas) AS filas_fact,
        (SELECT count(*) FROM fact_ventas ANTI JOIN dim_cliente USING (customer_key)) AS filas_huerfanas
    UNION ALL
    SELECT
        'dim_producto' AS tabla,
        (SELECT count(*) FROM dim_producto) AS miembros,
        (SELECT count(*) FROM dim_producto SEMI JOIN fact_ventas USING (product_key)) AS miembros_con_ventas,
        (SELECT count(*) FROM fact_ventas) AS filas_fact,
        (SELECT count(*) FROM fact_ventas ANTI JOIN dim_producto USING (product_key)) AS filas_huerfanas
    UNION ALL
    SELECT
        'dim_fecha' AS tabla,
        (SELECT count(*) FROM dim_fecha) AS miembros,
        (SELECT count(*) FROM dim_fecha SEMI JOIN fact_ventas USING (date_key)) AS miembros_con_ventas,
        (SELECT count(*) FROM fact_ventas) AS filas_fact,
        (SELECT count(*) FROM fact_ventas ANTI JOIN dim_fecha USING (date_key)) AS filas_huerfanas
)
