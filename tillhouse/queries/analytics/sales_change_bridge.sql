-- uses: fact_ventas
WITH
yearly AS (
    SELECT
        product_key, year(fecha_pedido)::INTEGER AS anio, sum(cantidad) AS q,
        sum(cantidad * (precio_unitario::DECIMAL(28, 2) * 100)::HUGEINT) AS g,
        sum((monto_total::DECIMAL(28, 2) * 100)::HUGEINT) AS v
    FROM fact_ventas
    GROUP BY ALL
),
paired AS (
    SELECT *, (2 * q1 * g0 + q0) // (2 * q0) AS b
    FROM (SELECT product_key, anio + 1 AS anio, q AS q0, g AS g0, v AS v0 FROM yearly)
    FULL JOIN (SELECT product_key, anio, q AS q1, g AS g1, v AS v1 FROM yearly) USING (product_key, anio)
),
cents AS (
    SELECT
        anio, categoria,
        sum(v0) AS ventas_previas,
        sum(v1) AS ventas,
        sum(v1) FILTER (v0 IS NULL) AS altas,
        -sum(v0) FILTER (v1 IS NULL) AS bajas,
        sum(b - g0) AS efecto_volumen,
        sum(g1 - b) AS efecto_precio,
        sum((g0 - v0) - (g1 - v1)) AS efecto_descuento
    FROM paired JOIN dim_producto USING (product_key)
    WHERE anio IN (SELECT anio FROM yearly) AND anio - 1 IN (SELECT anio FROM yearly)
    GROUP BY anio, categoria
)
SELECT anio, categoria, (coalesce(COLUMNS(* EXCLUDE (anio, categoria)), 0)::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2)
FROM cents
