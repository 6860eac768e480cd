-- uses: classified_lines
SELECT ds_item, strict_type, coalesce(arg_min(food_type, priority), 'Non-food') AS folded_type,
    n_lines
FROM (
    SELECT ds_item, strip_accents(lower(ds_item)) AS folded, food_type AS strict_type,
        count(*) AS n_lines
    FROM classified_lines
    WHERE ds_item IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT *, strip_accents(lower(keyword)) AS needle FROM food_keywords)
    ON contains(folded, needle)
GROUP BY ds_item, strict_type, n_lines
