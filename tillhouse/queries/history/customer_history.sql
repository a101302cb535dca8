-- uses: numbered_customers
WITH
sightings AS (
    SELECT customer_id, ciudad, pais, segmento, _source_modification_time AS valido_desde
    FROM numbered_customers
    WHERE segmento IN ('Retail', 'Premium')
    QUALIFY arrival = max(arrival) OVER (PARTITION BY customer_id, _source_modification_time)
),
changes AS (
    SELECT *
    FROM sightings
    QUALIFY [ciudad, pais, segmento]
        IS DISTINCT FROM lag([ciudad, pais, segmento]) OVER (PARTITION BY customer_id ORDER BY valido_desde)
)
SELECT
    customer_id, (row_number() OVER in_time)::INTEGER AS version, ciudad, pais, segmento,
    valido_desde, lead(valido_desde) OVER in_time AS valido_hasta, valido_hasta IS NULL AS vigente
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valido_desde)
