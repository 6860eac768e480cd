-- uses: classified_lines
WITH monthly AS (
    SELECT store, cd_item, ds_item, food_type, purchase_month,
        sum(qtde) AS quantity, sum(vl_total) AS total
    FROM classified_lines
    WHERE store NOTNULL AND cd_item NOTNULL AND ds_item NOTNULL AND purchased_at NOTNULL
        AND isfinite(qtde) AND qtde > 0 AND isfinite(vl_total) AND vl_total > 0
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((purchase_month + INTERVAL 12 MONTHS)::DATE AS purchase_month) FROM monthly
), sums AS (
    SELECT food_type, purchase_month, sum(m.total) AS spend, sum(e.total) AS previous_spend,
        sum(e.total) FILTER (m.total NOTNULL) AS a, sum(m.quantity * e.total / e.quantity) AS b,
        sum(m.total) FILTER (e.total NOTNULL) AS c
    FROM monthly m FULL JOIN earlier e USING (store, cd_item, ds_item, food_type, purchase_month)
    GROUP BY ALL
)
SELECT food_type, purchase_month, spend, previous_spend, b / a AS quantity_factor,
    c / b AS price_factor, spend / previous_spend * a / c AS assortment_factor
FROM sums
WHERE a NOTNULL
