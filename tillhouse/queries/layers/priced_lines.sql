-- uses: silver_detalle_pedidos
SELECT
    *,
    TRY_CAST(round(cantidad * precio_unitario::DECIMAL(28, 2) * (1 - descuento), 2) AS DECIMAL(18, 2)) AS monto_total
FROM silver_detalle_pedidos
