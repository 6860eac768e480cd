-- uses: deliveries
WITH RECURSIVE seen AS (
    SELECT DISTINCT upper(trim(store, ' ')) AS store_name,
        if(length(tax_digits) = 14, tax_digits[:8], NULL) AS root
    FROM deliveries
    WHERE trim(store, ' ') <> ''
), reachable (store_name, other) AS (
    SELECT store_name, store_name FROM seen
    UNION
    SELECT reachable.store_name, b.store_name
    FROM reachable JOIN seen AS a ON a.store_name = other JOIN seen AS b USING (root)
), named AS (
    SELECT store_name, min(other) AS company FROM reachable GROUP BY ALL
)
SELECT store_name, company, n_names, n_roots
FROM named
JOIN (
    SELECT company, count(DISTINCT store_name) AS n_names, count(DISTINCT root) AS n_roots
    FROM named JOIN seen USING (store_name)
    GROUP BY ALL
) USING (company)
