-- uses: delivery_lines
SELECT store, cd_item, vl_unit AS price, purchased_at, receipt_id,
    count(*) OVER product AS n_observations
FROM delivery_lines
WHERE is_priced AND purchased_at IS NOT NULL AND store <> '' AND cd_item <> ''
WINDOW product AS (PARTITION BY store, cd_item)
QUALIFY row_number() OVER (
    product ORDER BY purchased_at DESC, landed_at DESC, receipt_id DESC, line_no DESC
) = 1
