-- The last delivery of each fiscal key, and every delivery without one.
-- uses: deliveries
SELECT * FROM deliveries
QUALIFY fiscal_key IS NULL
    OR row_number() OVER (PARTITION BY fiscal_key ORDER BY landed_at DESC, receipt_id DESC) = 1
