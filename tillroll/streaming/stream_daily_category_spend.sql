-- uses: delivery_lines
SELECT purchased_at::DATE AS purchase_day, food_type, count(*) AS n_lines,
    round(sum(spent), 2)::DOUBLE AS spend
FROM delivery_lines
WHERE landed_at BETWEEN purchased_at AND purchased_at + INTERVAL 168 HOURS
GROUP BY ALL
