-- uses: deliveries
SELECT receipt_id, fiscal_key AS access_key, landed_at, store, n_lines
FROM deliveries
QUALIFY fiscal_key IS NULL
    OR row_number() OVER (PARTITION BY fiscal_key ORDER BY landed_at, receipt_id) = 1
