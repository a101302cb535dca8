-- uses: fact_ventas
SELECT
    descuento,
    count(*) AS lineas,
    sum(cantidad)::BIGINT AS unidades,
    sum(cantidad * precio_unitario::DECIMAL(28, 2)) AS bruto,
    sum(monto_total) AS ventas,
    bruto - ventas AS cedido
FROM fact_ventas
GROUP BY descuento
