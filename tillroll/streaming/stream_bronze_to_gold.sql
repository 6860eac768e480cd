-- uses: file_lines
SELECT file_id, ds_item AS description, vl_total AS total_price, store, purchased_at, food_type
FROM file_lines
