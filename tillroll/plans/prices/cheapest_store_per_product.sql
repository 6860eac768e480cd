-- uses: silver_lines
SELECT cd_item, count(*) AS n_stores, first(store ORDER BY vl_unit, store) AS cheapest_store,
    first(purchased_at ORDER BY vl_unit, store) AS seen_at, min(vl_unit) AS min_price,
    max(vl_unit) AS max_price
FROM (
    SELECT * FROM silver_lines
    WHERE is_product AND is_priced AND purchased_at IS NOT NULL
        AND regexp_full_match(cd_item, '[0-9]{13}')
    QUALIFY row_number() OVER (PARTITION BY store, cd_item ORDER BY purchased_at DESC, vl_unit) = 1
)
GROUP BY cd_item
HAVING count(*) >= 2
