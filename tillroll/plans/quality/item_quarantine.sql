-- uses: delivery_lines
SELECT receipt_id, line_no,
    [name FOR name IN [
        if(trim(ds_item, ' ') <> '', NULL, 'descricao'),
        if(purchased_at IS NOT NULL, NULL, 'purchase_date'),
        if(isfinite(qtde), NULL, 'qtde'),
        if(trim(store, ' ') <> '', NULL, 'store'),
        if(isfinite(vl_total), NULL, 'vl_total'),
        if(isfinite(vl_unit), NULL, 'vl_unit')
    ] IF name IS NOT NULL] AS reasons
FROM delivery_lines
WHERE len(reasons) > 0
