SELECT store, cd_item,
    first(ds_item ORDER BY same_description DESC, ds_item) AS ds_item,
    first(un ORDER BY same_unit DESC, un) AS un,
    count(DISTINCT ds_item) AS n_descriptions, count(*) AS n_lines,
    min(purchased_at) AS first_purchased_at, max(purchased_at) AS last_purchased_at
FROM (
    SELECT *, count(ds_item) OVER (PARTITION BY store, cd_item, ds_item) AS same_description,
        count(un) OVER (PARTITION BY store, cd_item, un) AS same_unit
    FROM purchases
    WHERE store <> '' AND cd_item <> ''
)
GROUP BY store, cd_item
