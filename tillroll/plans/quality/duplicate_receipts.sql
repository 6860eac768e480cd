-- uses: delivery_lines
SELECT receipt_id, first_value(receipt_id) OVER (same ORDER BY landed_at, receipt_id) AS kept_id,
    count(*) OVER same AS group_size
FROM (
    SELECT receipt_id, landed_at, store, purchase_date, list(content ORDER BY content) AS lines
    FROM delivery_lines
    GROUP BY ALL
)
WINDOW same AS (PARTITION BY store, purchase_date, lines)
QUALIFY group_size > 1
