-- uses: silver_lines
WITH described AS (
    SELECT search_id, loja, ds_item
    FROM (SELECT DISTINCT ds_item, lower(ds_item) AS lowered FROM purchases)
    JOIN saved_searches ON contains(lowered, lower(item))
), found AS (
    SELECT * FROM described JOIN silver_lines USING (ds_item)
    WHERE contains(lower(store), lower(loja))
)
SELECT search_id, count(store) AS n_lines, count(DISTINCT store) AS n_stores,
    min(vl_unit) FILTER (is_priced) AS min_price, max(purchased_at) AS last_purchased_at
FROM saved_searches LEFT JOIN found USING (search_id)
GROUP BY ALL
