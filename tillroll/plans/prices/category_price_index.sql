-- uses: classified_lines
WITH monthly AS (
    SELECT store, cd_item, ds_item, food_type, purchase_month, avg(vl_unit) AS price
    FROM classified_lines
    WHERE is_priced
    GROUP BY ALL
), links AS (
    SELECT food_type, own.purchase_month, count(*) AS n_products,
        geomean(own.price / earlier.price) AS link
    FROM monthly AS own JOIN monthly AS earlier USING (store, cd_item, ds_item, food_type)
    WHERE earlier.purchase_month + INTERVAL 1 MONTH = own.purchase_month
    GROUP BY 1, 2
)
SELECT *, 100 * product(link) OVER (PARTITION BY food_type ORDER BY purchase_month) AS price_index
FROM links
