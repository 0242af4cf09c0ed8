WITH RECURSIVE records AS (
    SELECT DISTINCT customer_unique_id AS person, customer_id
    FROM raw_customers WHERE $populated(customer_unique_id)
), reaches(person, other) AS (
    SELECT person, person FROM records
    UNION
    SELECT reaches.person, far.person
    FROM reaches JOIN records AS near ON near.person = other JOIN records AS far USING (customer_id)
    WHERE $populated(customer_id)
)
SELECT person AS customer_unique_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reaches
GROUP BY person
