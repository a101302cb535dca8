-- uses: cleaned_customers
WITH RECURSIVE
addresses AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY email) AS hub
    FROM cleaned_customers
    WHERE email SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'
),
links (one, other) AS (SELECT customer_id, hub FROM addresses UNION SELECT hub, customer_id FROM addresses),
reached (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM cleaned_customers
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS grupo_id, count(*) OVER (PARTITION BY min(origin)) AS cuentas
FROM reached
GROUP BY customer_id
