-- uses: silver_lines
SELECT store, ds_item,
    row_number() OVER (PARTITION BY store ORDER BY spend DESC, ds_item)::INT AS place,
    n_lines, spend
FROM (
    SELECT store, ds_item, count(*) AS n_lines, round(sum(spent), 2)::DOUBLE AS spend
    FROM silver_lines
    WHERE store IS NOT NULL AND ds_item IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
