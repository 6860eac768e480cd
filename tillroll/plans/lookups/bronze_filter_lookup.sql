-- uses: file_lines
SELECT cd_item, ds_item, qtde_text AS qtde, un, vl_unit_text AS vl_unit,
    vl_total_text AS vl_total, store, purchased_at, item, loja
FROM file_lines
JOIN item_filters ON lower(ds_item) LIKE lower('%' || item || '%') ESCAPE '\'
    AND lower(store) LIKE lower('%' || loja || '%') ESCAPE '\'
