-- uses: first_customers
SELECT * REPLACE (if(lower(trim(segmento, ' ' || chr(9))) = 'retail', 'Retail', 'Premium') AS segmento)
FROM first_customers
WHERE lower(trim(segmento, ' ' || chr(9))) IN ('retail', 'premium')
