-- uses: classified_lines
SELECT ds_item AS description,
    CASE
        WHEN ds_item IS NULL THEN 'no_description'
        WHEN keyword IS NULL THEN 'unmatched'
        ELSE 'keyword'
    END AS reason,
    keyword
FROM classified_lines
WHERE is_food = 'No' AND food_type = 'Non-food'
