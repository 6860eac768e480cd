SELECT coalesce(month, 'all') AS period, count(*) AS n_files,
    count(*) FILTER (size = 0) AS n_empty, coalesce(sum(size), 0)::BIGINT AS total_bytes,
    coalesce(max(size), 0) AS max_bytes
FROM (SELECT strftime(landed_at, '%Y-%m') AS month, strlen(body) AS size FROM receipt_files)
GROUP BY ROLLUP (month)
