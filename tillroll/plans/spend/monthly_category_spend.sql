-- uses: classified_lines
WITH totals AS (
    SELECT purchase_month, food_type, count(*) AS n_lines, round(sum(spent), 2) AS spend
    FROM classified_lines
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
)
SELECT own.purchase_month, own.food_type, own.n_lines, own.spend::DOUBLE AS spend,
    own.n_lines / sum(own.n_lines) OVER (PARTITION BY own.purchase_month) AS line_share,
    (own.spend - earlier.spend)::DOUBLE AS spend_change
FROM totals AS own
LEFT JOIN totals AS earlier ON earlier.food_type = own.food_type
    AND earlier.purchase_month + INTERVAL 1 MONTH = own.purchase_month
