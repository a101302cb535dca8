-- uses: first_customers
SELECT * FROM first_customers WHERE segmento IN ('Retail', 'Premium')
