-- uses: delivery_lines, last_deliveries
SELECT receipt_id, line_no, fiscal_key AS access_key, cd_item, ds_item, qtde, un, vl_unit,
    vl_total, store, purchased_at
FROM delivery_lines SEMI JOIN last_deliveries USING (receipt_id)
