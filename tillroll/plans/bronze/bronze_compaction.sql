-- uses: file_receipts
SELECT coalesce(strftime(purchased_at, '%Y-%m'), 'unknown') AS purchase_month,
    count(*) AS n_receipts, coalesce(sum(len(items)), 0)::BIGINT AS n_items,
    count(DISTINCT file_id) AS n_source_files
FROM file_receipts
GROUP BY 1
