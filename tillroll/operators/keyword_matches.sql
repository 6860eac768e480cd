-- Each different description with every keyword inside it, or once with nulls if there is none.
SELECT *
FROM (SELECT ds_item, count(*) AS n_lines FROM purchases WHERE ds_item IS NOT NULL GROUP BY ALL)
LEFT JOIN food_keywords ON contains(lower(ds_item), lower(keyword))
