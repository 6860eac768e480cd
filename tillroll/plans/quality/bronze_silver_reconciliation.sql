-- uses: deliveries
SELECT store, purchased_at, receipt_id, n_lines AS bronze_lines, coalesce(n, 0) AS silver_lines,
    CASE
        WHEN silver_lines = bronze_lines THEN 'equal'
        WHEN silver_lines = 0 THEN 'missing'
        WHEN silver_lines < bronze_lines THEN 'partial'
        ELSE 'excess'
    END AS status
FROM deliveries
LEFT JOIN (SELECT store, purchased_at, count(*) AS n FROM purchases GROUP BY ALL)
    USING (store, purchased_at)
WHERE store IS NOT NULL AND purchased_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store, purchased_at ORDER BY landed_at DESC, receipt_id DESC
) = 1
