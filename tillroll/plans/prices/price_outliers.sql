-- uses: silver_lines
SELECT store, cd_item, ds_item, purchased_at, vl_unit, median(vl_unit) OVER product AS median_price
FROM silver_lines
WHERE is_product AND is_priced
WINDOW product AS (PARTITION BY store, cd_item)
QUALIFY count(*) OVER product >= 5 AND (vl_unit > median_price * 4 OR vl_unit < median_price / 4)
