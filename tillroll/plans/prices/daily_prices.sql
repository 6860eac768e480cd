-- Each store product's lowest price on each day.
-- uses: silver_lines
SELECT store, cd_item, purchase_day AS day, min(vl_unit) AS price
FROM silver_lines
WHERE is_product AND is_priced AND purchased_at IS NOT NULL
GROUP BY ALL
