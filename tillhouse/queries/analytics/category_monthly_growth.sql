-- uses: fact_ventas
WITH months AS (
    SELECT categoria, date_trunc('month', fecha_pedido)::DATE AS mes, sum(monto_total) AS ventas
    FROM fact_ventas JOIN dim_producto USING (product_key)
    GROUP BY ALL
)
SELECT
    this.*,
    sum(this.ventas) OVER (PARTITION BY this.categoria, year(this.mes) ORDER BY this.mes) AS acumulado_anual,
    (this.ventas - month_ago.ventas)::DOUBLE / nullif(month_ago.ventas, 0) AS crecimiento_mensual,
    (this.ventas - year_ago.ventas)::DOUBLE / nullif(year_ago.ventas, 0) AS crecimiento_anual
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.categoria IS NOT DISTINCT FROM this.categoria AND month_ago.mes = this.mes - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.categoria IS NOT DISTINCT FROM this.categoria AND year_ago.mes = this.mes - INTERVAL 12 MONTH
