-- uses: deliveries, delivery_lines
WITH last AS (
    SELECT receipt_id, store, purchased_at, n_lines FROM deliveries
    WHERE store IS NOT NULL AND purchased_at IS NOT NULL AND n_lines > 0
    QUALIFY row_number()
        OVER (PARTITION BY store, purchased_at ORDER BY landed_at DESC, receipt_id DESC) = 1
), wrong AS (
    SELECT receipt_id, store, purchased_at, if(n IS NULL, 'added', 'replaced') AS origin
    FROM last
    LEFT JOIN (SELECT store, purchased_at, count(*) AS n FROM purchases GROUP BY ALL)
        USING (store, purchased_at)
    WHERE n IS DISTINCT FROM n_lines
)
SELECT *, 'kept' AS origin FROM purchases ANTI JOIN wrong USING (store, purchased_at)
UNION ALL
SELECT cd_item, ds_item, qtde, un, vl_unit, vl_total, store, purchased_at, origin
FROM delivery_lines JOIN wrong USING (receipt_id, store, purchased_at)
