-- uses: silver_lines
SELECT isodow(purchased_at)::INT AS weekday_no, hour(purchased_at)::INT AS hour_no,
    count(*) AS n_baskets, avg(n_lines) AS mean_lines, median(value) AS median_value
FROM (
    SELECT store, purchased_at, count(*) AS n_lines, round(sum(spent), 2)::DOUBLE AS value
    FROM silver_lines
    WHERE store IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
