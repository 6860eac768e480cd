-- uses: deliveries, delivery_lines
WITH steps AS (
    SELECT receipt_id, fiscal_key, n_lines, row_number() OVER in_order AS version_no,
        lag(receipt_id) OVER in_order AS previous_id, lag(n_lines) OVER in_order AS n_before
    FROM deliveries
    WHERE fiscal_key IS NOT NULL
    WINDOW in_order AS (PARTITION BY fiscal_key ORDER BY landed_at, receipt_id)
    QUALIFY version_no > 1
), bags AS (
    SELECT receipt_id, content, count(*) AS n FROM delivery_lines GROUP BY ALL
), shared AS (
    SELECT steps.receipt_id, sum(least(new.n, old.n)) AS n
    FROM steps
    JOIN bags AS new ON new.receipt_id = steps.receipt_id
    JOIN bags AS old ON old.receipt_id = previous_id AND old.content = new.content
    GROUP BY ALL
)
SELECT receipt_id, fiscal_key AS access_key, version_no, previous_id,
    coalesce(n, 0)::BIGINT AS n_kept, n_lines - n_kept AS n_added, n_before - n_kept AS n_removed
FROM steps LEFT JOIN shared USING (receipt_id)
