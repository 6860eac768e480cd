-- uses: filter_matches
SELECT filter_id, purchase_month, unit, count(*) AS n_lines, min(vl_unit) AS min_price,
    avg(vl_unit) AS mean_price, max(vl_unit) AS max_price
FROM filter_matches
WHERE purchased_at IS NOT NULL AND is_priced
GROUP BY ALL
