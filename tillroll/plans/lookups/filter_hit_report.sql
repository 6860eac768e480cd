-- uses: filter_matches
SELECT filter_id, item_filters.item, item_filters.loja, count(store) AS n_matched,
    count(*) FILTER (n_filters = 1) AS n_matched_alone, count(DISTINCT store) AS n_stores
FROM item_filters
LEFT JOIN (
    SELECT *, count(DISTINCT filter_id) OVER (PARTITION BY ds_item, store) AS n_filters
    FROM filter_matches
) USING (filter_id)
GROUP BY 1, 2, 3
