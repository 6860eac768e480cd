-- uses: silver_lines, delivery_lines
SELECT purchase_month, store, count(*) AS n_lines, round(sum(spent), 2)::DOUBLE AS spend,
    bool_or(bool_or(is_new)) OVER (PARTITION BY purchase_month) AS refreshed
FROM (
    SELECT purchase_month, store, spent, false AS is_new FROM silver_lines
    UNION ALL
    SELECT date_trunc('month', purchased_at)::DATE, store, spent, true FROM delivery_lines
)
WHERE purchase_month IS NOT NULL AND store IS NOT NULL
GROUP BY purchase_month, store
