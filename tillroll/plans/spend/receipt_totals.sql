-- uses: delivery_lines
SELECT receipt_id, coalesce(sum(n), 0)::BIGINT AS n_lines,
    coalesce(round(sum(all_spent), 2), 0)::DOUBLE AS spend,
    coalesce(round(sum(food_spent), 2), 0)::DOUBLE AS food_spend,
    first(food_type ORDER BY n DESC, food_type) AS main_type
FROM receipts
LEFT JOIN (
    SELECT receipt_id, food_type, count(*) AS n, sum(spent) AS all_spent,
        sum(spent) FILTER (is_food = 'Yes') AS food_spent
    FROM delivery_lines
    GROUP BY ALL
) USING (receipt_id)
GROUP BY receipt_id
