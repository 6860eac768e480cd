-- uses: silver_lines
SELECT store, purchase_day, round(spent, 2)::DOUBLE AS spend,
    round(sum(spent) OVER last_30_days, 2)::DOUBLE AS spend_30d,
    round(sum(spent) OVER year_so_far, 2)::DOUBLE AS spend_ytd,
    count(*) OVER last_30_days AS active_days_30d
FROM (
    SELECT store, purchase_day, sum(spent) AS spent
    FROM silver_lines
    WHERE store IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
)
WINDOW last_30_days AS (PARTITION BY store ORDER BY purchase_day RANGE INTERVAL 29 DAYS PRECEDING),
    year_so_far AS (PARTITION BY store, year(purchase_day) ORDER BY purchase_day)
