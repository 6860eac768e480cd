-- uses: keyword_matches
SELECT ds_item, winner AS food_type, word AS keyword,
    list_sort([type FOR type IN types IF type <> winner]) AS other_types, n_lines
FROM (
    SELECT ds_item, n_lines, arg_min(food_type, priority) AS winner,
        arg_min(keyword, priority) AS word, list(DISTINCT food_type) AS types
    FROM keyword_matches
    GROUP BY ALL
)
WHERE len(types) > 1
