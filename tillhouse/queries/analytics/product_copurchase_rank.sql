-- uses: basket_pairs
WITH RECURSIVE
links (product_key, neighbour, weight) AS (
    SELECT producto_a, producto_b, pedidos FROM basket_pairs
    UNION ALL SELECT producto_b, producto_a, pedidos FROM basket_pairs
),
nodes AS (
    SELECT product_key, count(*) AS vecinos, sum(weight)::BIGINT AS peso, count(*) OVER () AS n
    FROM links
    GROUP BY product_key
),
scores (iteration, product_key, puntaje) AS (
    SELECT 0, product_key, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / n + 0.85 * sum(puntaje * weight / peso)
    FROM scores JOIN links USING (product_key) JOIN nodes USING (product_key)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT product_key, vecinos, peso, puntaje FROM nodes JOIN scores USING (product_key) WHERE iteration = 20
