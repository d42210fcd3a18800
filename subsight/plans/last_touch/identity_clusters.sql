WITH RECURSIVE reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM identity_map WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r
    JOIN identity_map a ON a.customer_id = r.other
    JOIN identity_map b ON b.person_id = a.person_id
)
SELECT DISTINCT
    customer_id, cluster_id,
    count(DISTINCT customer_id) OVER (PARTITION BY cluster_id) AS cluster_customers,
    count(DISTINCT person_id) OVER (PARTITION BY cluster_id) AS cluster_persons,
    count(DISTINCT person_id) OVER (PARTITION BY customer_id) AS own_persons
FROM (SELECT customer_id, min(other) AS cluster_id FROM reach GROUP BY ALL)
JOIN identity_map USING (customer_id)
