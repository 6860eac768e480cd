-- uses: file_receipts
SELECT file_id, date_trunc('month', receipt_files.landed_at)::DATE AS batch_month,
    coalesce(sum(len(items)), 0)::BIGINT AS n_rows
FROM receipt_files LEFT JOIN file_receipts USING (file_id)
GROUP BY 1, 2
