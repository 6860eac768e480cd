-- uses: silver_lines
SELECT ds_item, unit, purchase_month, count(*) AS n_lines, count(DISTINCT store) AS n_stores,
    min(vl_unit) AS min_price, median(vl_unit) AS median_price, max(vl_unit) AS max_price,
    sum(qtde * vl_unit) / sum(qtde) AS weighted_price
FROM silver_lines
WHERE ds_item IS NOT NULL AND purchased_at IS NOT NULL AND is_priced AND isfinite(qtde) AND qtde > 0
GROUP BY ALL
