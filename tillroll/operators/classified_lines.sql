-- The purchases with their deciding keyword and class.
-- uses: silver_lines, keyword_matches
SELECT silver_lines.*, priority, keyword, coalesce(is_food, 'No') AS is_food,
    coalesce(food_type, 'Non-food') AS food_type
FROM silver_lines
LEFT JOIN (
    SELECT * FROM keyword_matches
    QUALIFY row_number() OVER (PARTITION BY ds_item ORDER BY priority) = 1
) USING (ds_item)
