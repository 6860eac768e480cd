-- uses: deliveries
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay,
    delays[(len(delays) * 95 + 99) // 100] AS p95_delay, delays[-1] AS max_delay
FROM (
    SELECT landed_at::DATE AS landing_date, count(*) AS n_receipts,
        count(*) FILTER (delay IS NULL) AS n_undated, count(*) FILTER (delay < 0) AS n_early,
        count(*) FILTER (purchased_at < date_trunc('month', landed_at)) AS n_earlier_month,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (
        SELECT *, date_diff('second', purchased_at, date_trunc('second', landed_at)) AS delay
        FROM deliveries
    )
    GROUP BY 1
)
