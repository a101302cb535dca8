-- uses: fact_ventas
WITH
daily AS (SELECT fecha_pedido, canal_venta, sum(monto_total) AS ventas FROM fact_ventas GROUP BY ALL),
grid AS (SELECT fecha, unnest((SELECT list(DISTINCT canal_venta) FROM daily)) AS canal_venta FROM dim_fecha),
looks AS (SELECT *, unnest(range(0, 57, 7))::INTEGER AS days_back FROM grid),
compared AS (
    SELECT
        fecha, looks.canal_venta,
        coalesce(sum(ventas) FILTER (days_back = 0), 0) AS today,
        list_sort(list(coalesce(ventas, 0)) FILTER (days_back > 0)) AS earlier
    FROM looks
    LEFT JOIN daily ON fecha_pedido = fecha - days_back AND daily.canal_venta IS NOT DISTINCT FROM looks.canal_venta
    GROUP BY ALL
)
SELECT
    fecha, canal_venta, today AS ventas,
    (earlier[4] + earlier[5])::DOUBLE / 2 AS mediana,
    CASE WHEN today > earlier[4] + earlier[5] THEN 'high' WHEN 4 * today < earlier[4] + earlier[5] THEN 'low' END
        AS tipo
FROM compared
WHERE mediana > 0 AND tipo IS NOT NULL
