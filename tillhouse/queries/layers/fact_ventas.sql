-- uses: fact_candidates
SELECT *
FROM fact_candidates
WHERE cantidad > 0 AND precio_unitario > 0 AND descuento BETWEEN 0 AND 1 AND monto_total >= 0
