-- uses: daily_prices
SELECT store, cd_item, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY store, cd_item ORDER BY min(day)) AS valid_to,
    price, count(*) AS n_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY store, cd_item ORDER BY day)
        - row_number() OVER (PARTITION BY store, cd_item, price ORDER BY day) AS run
    FROM daily_prices
)
GROUP BY store, cd_item, price, run
