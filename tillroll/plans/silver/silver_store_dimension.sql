-- uses: deliveries
SELECT tax_digits AS cnpj,
    last(store ORDER BY landed_at, receipt_id) FILTER (store <> '') AS store,
    last(store_state_code ORDER BY landed_at, receipt_id) FILTER (store_state_code <> '')
        AS store_state_code,
    last(store_address ORDER BY landed_at, receipt_id) FILTER (store_address <> '')
        AS store_address,
    count(*) AS n_deliveries, min(purchased_at) AS first_purchased_at,
    max(purchased_at) AS last_purchased_at
FROM deliveries
WHERE length(tax_digits) = 14
GROUP BY tax_digits
