-- uses: classified_lines
SELECT cd_item AS code, ds_item AS description, qtde AS quantity, un AS unit,
    vl_unit AS unit_price, vl_total AS total_price, store, purchased_at, is_food, food_type
FROM classified_lines
