-- uses: classified_lines
WITH RECURSIVE lines AS (
    SELECT dense_rank() OVER (ORDER BY store, purchased_at) AS basket, keyword
    FROM classified_lines
    WHERE store IS NOT NULL AND purchased_at IS NOT NULL
), total AS (
    SELECT max(basket) AS n, greatest(10, ceil(max(basket) / 100)) AS needed FROM lines
), goods AS (
    SELECT DISTINCT basket, keyword FROM lines WHERE keyword IS NOT NULL
), sets (members, baskets) AS (
    SELECT [keyword], list(basket) FROM goods
    GROUP BY keyword
    HAVING count(*) >= (SELECT needed FROM total)
    UNION ALL
    SELECT list_append(members, keyword), list(basket)
    FROM (SELECT members, unnest(baskets) AS basket FROM sets) JOIN goods USING (basket)
    WHERE keyword > members[-1]
    GROUP BY members, keyword
    HAVING count(*) >= (SELECT needed FROM total)
)
SELECT array_to_string(members, '|') AS goods, len(members)::INT AS n_goods,
    len(baskets) AS n_baskets, len(baskets) / (SELECT n FROM total) AS support
FROM sets
