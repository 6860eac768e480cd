-- uses: silver_lines
WITH products AS (
    SELECT store, cd_item, round(sum(spent), 2) AS spend
    FROM silver_lines
    WHERE is_product AND isfinite(vl_total) AND vl_total >= 0.01
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER by_spend AS place, sum(spend) OVER by_spend AS so_far,
        sum(spend) OVER () AS total
    FROM products
    WINDOW by_spend AS (ORDER BY spend DESC, store, cd_item)
)
SELECT store, cd_item, place, spend::DOUBLE AS spend,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - spend) * 100 < total * 80 THEN 'A'
        WHEN (so_far - spend) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
