-- uses: file_lines
SELECT ds_item AS description, is_food, food_type FROM file_lines
