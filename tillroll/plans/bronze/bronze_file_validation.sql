-- uses: first_json_values, file_receipts
SELECT file_id, file_name,
    CASE
        WHEN is_blank THEN 'empty'
        WHEN NOT is_json THEN 'malformed'
        WHEN objects IS NULL THEN 'not_receipts'
        WHEN has_more THEN 'trailing_data'
        WHEN has_bad_purchase THEN 'bad_purchase'
        ELSE 'ok'
    END AS status,
    coalesce(len(objects), 0) AS n_receipts, coalesce(items, 0)::BIGINT AS n_items
FROM first_json_values
LEFT JOIN (
    SELECT file_id, sum(len(items)) AS items,
        bool_or(json_type(receipt, '$.purchase') NOT IN ('NULL', 'ARRAY')) AS has_bad_purchase
    FROM file_receipts
    GROUP BY ALL
) USING (file_id)
