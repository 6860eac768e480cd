-- uses: last_deliveries, delivery_lines
SELECT (3 - bit_count(grouping(store_state_code, store, cnpj)))::INT AS depth,
    store_state_code, store, cnpj, count(*) AS n_receipts,
    coalesce(sum(n_lines), 0)::BIGINT AS n_lines, coalesce(round(sum(spent), 2), 0)::DOUBLE AS spend
FROM (
    SELECT coalesce(nullif(store_state_code, ''), 'unknown') AS store_state_code,
        coalesce(nullif(store, ''), 'unknown') AS store,
        coalesce(nullif(tax_digits, ''), 'unknown') AS cnpj, n_lines, spent
    FROM last_deliveries
    LEFT JOIN (SELECT receipt_id, sum(spent) AS spent FROM delivery_lines GROUP BY ALL)
        USING (receipt_id)
)
GROUP BY ROLLUP (store_state_code, store, cnpj)
