-- uses: silver_lines
WITH offers AS (
    SELECT purchase_month, store, entry, min(vl_unit)::DECIMAL(38, 8) AS price
    FROM silver_lines
    JOIN (SELECT DISTINCT lower(item) AS entry FROM item_filters WHERE item <> '')
        ON lower(ds_item) LIKE '%' || entry || '%' ESCAPE '\'
    WHERE store IS NOT NULL AND purchased_at IS NOT NULL AND is_priced
    GROUP BY ALL
), stores AS (
    SELECT purchase_month, store, count(*) AS n_found, round(sum(price), 2)::DOUBLE AS cost
    FROM offers
    GROUP BY ALL
)
SELECT purchase_month, store,
    row_number() OVER (PARTITION BY purchase_month ORDER BY n_found DESC, cost, store)::INT
        AS place,
    n_found, cost
FROM stores
QUALIFY place <= 10
