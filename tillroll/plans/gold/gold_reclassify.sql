-- uses: classified_lines
SELECT food_type AS old_type, coalesce(revised_type, 'Non-food') AS new_type, count(*) AS n_lines,
    count(DISTINCT ds_item) AS n_descriptions, round(sum(spent), 2)::DOUBLE AS spend
FROM classified_lines
LEFT JOIN (
    SELECT ds_item, arg_min(food_type, priority) AS revised_type
    FROM (SELECT DISTINCT ds_item FROM purchases)
    JOIN revised_keywords ON contains(lower(ds_item), lower(keyword))
    GROUP BY ALL
) USING (ds_item)
GROUP BY ALL
