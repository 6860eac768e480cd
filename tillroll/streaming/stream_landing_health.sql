-- uses: deliveries
SELECT time_bucket(INTERVAL 6 HOURS, landed_at) - to_hours(hours_back) AS window_start,
    count(*) AS n_receipts, count(*) FILTER (n_lines = 0) AS n_without_items,
    count(*) FILTER (fiscal_key IS NULL) AS n_without_key,
    count(*) FILTER (purchased_at IS NULL) AS n_bad_date
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM deliveries)
GROUP BY 1
