-- uses: silver_lines
SELECT store, cd_item, count(*) AS n_days, median(gap)::DOUBLE AS median_gap,
    max(gap)::INT AS max_gap, (max(store_last_day) - max(day))::INT AS days_since_last
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY store, cd_item ORDER BY day) AS gap,
        max(day) OVER (PARTITION BY store) AS store_last_day
    FROM (
        SELECT DISTINCT store, cd_item, purchase_day AS day FROM silver_lines
        WHERE is_product AND purchased_at IS NOT NULL
    )
)
GROUP BY store, cd_item
HAVING count(*) >= 2
