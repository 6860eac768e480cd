SELECT column_name, n_rows, n_rows - count(value) AS n_null,
    count(*) FILTER (is_unusable) AS n_unusable, count(DISTINCT value) AS n_distinct,
    min(extent) AS min_value, max(extent) AS max_value
FROM (SELECT column_name, (SELECT count(*) FROM purchases) AS n_rows FROM (DESCRIBE purchases))
LEFT JOIN (
    SELECT column_name, value, trim(value, ' ') = '' AS is_unusable, length(value)::DOUBLE AS extent
    FROM (UNPIVOT purchases ON cd_item, ds_item, un, store INTO NAME column_name VALUE value)
    UNION ALL
    SELECT column_name, if(value = 0, '0', value::TEXT), NOT isfinite(value),
        if(isfinite(value), value, NULL)
    FROM (UNPIVOT purchases ON qtde, vl_unit, vl_total INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'purchased_at', purchased_at::TEXT, false, NULL FROM purchases
) USING (column_name)
GROUP BY column_name, n_rows
