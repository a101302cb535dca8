-- uses: fact_ventas
SELECT *, count(*) OVER (PARTITION BY product_key) AS support, count(DISTINCT order_id) OVER () AS baskets
FROM (SELECT DISTINCT order_id, product_key FROM fact_ventas)
