-- uses: delivery_lines
SELECT receipt_id, line_no, filter_id, ds_item, store, line.item.vl_unit AS vl_unit, landed_at
FROM delivery_lines AS line
JOIN item_filters ON lower(ds_item) LIKE lower('%' || item_filters.item || '%') ESCAPE '\'
    AND lower(store) LIKE lower('%' || loja || '%') ESCAPE '\'
