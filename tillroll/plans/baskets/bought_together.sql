WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY ds_item) AS n
    FROM (
        SELECT DISTINCT store, purchased_at, ds_item FROM purchases
        WHERE store IS NOT NULL AND purchased_at IS NOT NULL AND ds_item <> ''
    )
)
SELECT a.ds_item AS item_a, b.ds_item AS item_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) / a.n AS confidence,
    count(*) * (SELECT count(DISTINCT (store, purchased_at)) FROM contents) / (a.n * b.n) AS lift
FROM contents AS a JOIN contents AS b USING (store, purchased_at)
WHERE a.ds_item < b.ds_item AND a.n >= 5 AND b.n >= 5
GROUP BY a.ds_item, b.ds_item, a.n, b.n
HAVING count(*) >= 5
