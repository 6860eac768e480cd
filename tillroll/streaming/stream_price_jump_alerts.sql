-- uses: delivery_lines
SELECT receipt_id, cd_item, store, price, lag(receipt_id) OVER in_order AS previous_id,
    lag(price) OVER in_order AS previous_price
FROM (
    SELECT receipt_id, landed_at, store, cd_item, min(vl_unit) AS price
    FROM delivery_lines
    WHERE is_priced AND store <> '' AND cd_item <> ''
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY store, cd_item ORDER BY landed_at, receipt_id)
QUALIFY price > 1.25 * previous_price
