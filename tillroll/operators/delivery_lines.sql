-- One row per delivered item, as printed (item) and cleaned, with its class.
-- uses: deliveries
WITH cleaned AS (
    SELECT *, item.codigo AS cd_item, item.descricao AS ds_item, item.un AS un,
        try_cast(replace(item.qtde, ',', '.') AS DOUBLE) AS qtde,
        try_cast(replace(item.vl_unit, ',', '.') AS DOUBLE) AS vl_unit,
        try_cast(replace(item.vl_total, ',', '.') AS DOUBLE) AS vl_total,
        to_json([item.codigo, item.descricao, item.qtde, item.un, item.vl_unit, item.vl_total])
            ::TEXT AS content
    FROM (
        SELECT receipt_id, landed_at, store, purchase_date, purchased_at, fiscal_key,
            unnest(purchase) AS item, generate_subscripts(purchase, 1)::INT AS line_no
        FROM deliveries
    )
), classes AS (
    SELECT ds_item, arg_min(is_food, priority) AS flag, arg_min(food_type, priority) AS type
    FROM (SELECT DISTINCT ds_item FROM cleaned)
    JOIN food_keywords ON contains(lower(ds_item), lower(keyword))
    GROUP BY ALL
)
SELECT cleaned.*, coalesce(flag, 'No') AS is_food, coalesce(type, 'Non-food') AS food_type,
    isfinite(vl_unit) AND vl_unit > 0 AS is_priced,
    (CASE WHEN isfinite(vl_total) THEN vl_total ELSE 0 END)::DECIMAL(38, 8) AS spent
FROM cleaned LEFT JOIN classes USING (ds_item)
