-- uses: delivery_lines, silver_lines
SELECT receipt_id, line_no, purchased_at, vl_unit, previous_at, previous_price,
    vl_unit / previous_price AS price_ratio
FROM (SELECT * FROM delivery_lines WHERE is_priced AND purchased_at IS NOT NULL) AS line
ASOF LEFT JOIN (
    SELECT store, cd_item, purchased_at AS previous_at, min(vl_unit) AS previous_price
    FROM silver_lines
    WHERE is_product AND is_priced AND purchased_at IS NOT NULL
    GROUP BY ALL
) AS known ON known.store = line.store AND known.cd_item = line.cd_item
    AND purchased_at > previous_at
