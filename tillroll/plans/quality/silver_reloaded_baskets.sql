-- uses: silver_lines
SELECT store, purchased_at, min(n) AS n_loads, sum(n)::BIGINT AS n_lines, count(*) AS n_different,
    round((sum(spent * n) * (min(n) - 1) * 100)::DOUBLE / min(n)) / 100 AS surplus_spend,
    count(*) < 3 AS is_ambiguous
FROM (SELECT *, count(*) AS n FROM silver_lines GROUP BY ALL)
WHERE store IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY store, purchased_at
HAVING min(n) > 1
