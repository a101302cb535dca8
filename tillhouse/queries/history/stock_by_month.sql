-- uses: stock_reports
WITH
months AS (
    SELECT unnest(generate_series(min(reported_in), max(reported_in), INTERVAL 1 MONTH))::DATE AS mes
    FROM stock_reports
),
in_force AS (
    SELECT *, greatest(stock_actual, 0) AS stock
    FROM months JOIN stock_reports ON reported_in <= mes
    QUALIFY arrival = max(arrival) OVER (PARTITION BY mes, product_id)
)
SELECT
    categoria, mes, count(*) AS productos, sum(stock)::BIGINT AS unidades,
    sum(stock * precio_unitario::DECIMAL(28, 2)) AS valor_stock
FROM in_force
GROUP BY ALL
