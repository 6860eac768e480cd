-- The purchases with the derived values that reports select and group by.
SELECT *, purchased_at::DATE AS purchase_day,
    date_trunc('month', purchased_at)::DATE AS purchase_month,
    coalesce(upper(trim(un, ' ')), '') AS unit,
    store <> '' AND cd_item <> '' AS is_product,
    isfinite(vl_unit) AND vl_unit > 0 AS is_priced,
    (CASE WHEN isfinite(vl_total) THEN vl_total ELSE 0 END)::DECIMAL(38, 8) AS spent
FROM purchases
