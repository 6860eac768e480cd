-- uses: deliveries, delivery_lines
SELECT receipt_id, coalesce(line_no, 0) AS line_no, cd_item, ds_item, item.qtde AS qtde, un,
    item.vl_unit AS vl_unit, item.vl_total AS vl_total, deliveries.store, deliveries.purchased_at
FROM deliveries LEFT JOIN delivery_lines USING (receipt_id)
